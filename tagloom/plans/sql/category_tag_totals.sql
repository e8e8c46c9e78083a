-- uses: video_tags, video_categories
SELECT category, tag, count(*) AS n_videos,
       TRY_CAST(sum(duration) AS BIGINT) AS total_duration, avg(duration) AS avg_duration
FROM video_tags JOIN video_categories USING (id)
GROUP BY category, tag
