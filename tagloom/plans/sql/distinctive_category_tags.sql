-- uses: video_tags, video_categories, category_tag_totals
WITH categories AS (
    SELECT category, count(*) AS n_members FROM video_categories GROUP BY category
), tags AS (
    SELECT tag, count(DISTINCT id) AS n_tagged
    FROM video_tags JOIN video_categories USING (id)
    GROUP BY tag
), lifts AS (
    SELECT category, tag, n_videos,
           n_videos * (SELECT count(DISTINCT id) FROM video_categories) / (n_members * n_tagged)
               AS lift
    FROM category_tag_totals JOIN categories USING (category) JOIN tags USING (tag)
    WHERE n_videos >= 5
)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY lift DESC, n_videos DESC, tag))::INT
           AS place,
       tag, n_videos, lift
FROM lifts
QUALIFY place <= 10
