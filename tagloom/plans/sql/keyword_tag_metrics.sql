-- uses: copies, video_tags
WITH found AS (
    SELECT keyword, id, count(*) OVER (PARTITION BY keyword) AS n_found
    FROM copies GROUP BY keyword, id
)
SELECT keyword, tag, count(*) AS n_videos, count(*) / n_found AS share,
       TRY_CAST(sum(duration) AS BIGINT) AS total_duration, avg(duration) AS avg_duration,
       TRY_CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS viewCount
FROM found JOIN video_tags USING (id)
GROUP BY keyword, tag, n_found
