-- uses: nearest_category_per_video, video_categories
WITH counted AS (
    SELECT category_code, category,
           count(DISTINCT id) OVER (PARTITION BY category_code) AS in_cluster,
           count(*) OVER (PARTITION BY category) AS in_category
    FROM nearest_category_per_video JOIN video_categories USING (id)
    WHERE category_code IS NOT NULL
)
SELECT category_code, category, count(*) AS n_videos,
       count(*) / in_cluster AS cluster_share, count(*) / in_category AS category_share,
       row_number() OVER (PARTITION BY category_code ORDER BY count(*) DESC, category) = 1
           AS is_best
FROM counted
GROUP BY category_code, category, in_cluster, in_category
