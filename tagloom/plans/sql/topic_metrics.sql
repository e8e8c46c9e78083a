-- uses: videos, video_tags
WITH members AS (
    SELECT id, unnest(list_distinct(topics)) AS topic FROM videos
), leaders AS (
    SELECT topic, tag AS top_tag, count(*) AS top_tag_videos
    FROM members JOIN video_tags USING (id)
    GROUP BY topic, tag
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, tag) = 1
)
SELECT topic, count(*) AS n_videos,
       TRY_CAST(sum(duration) AS BIGINT) AS total_duration, avg(duration) AS avg_duration,
       TRY_CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS viewCount, top_tag, top_tag_videos
FROM members JOIN videos USING (id) JOIN leaders USING (topic)
GROUP BY topic, top_tag, top_tag_videos
