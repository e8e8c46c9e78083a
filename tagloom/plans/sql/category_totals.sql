-- uses: videos, video_categories
SELECT category, count(*) AS n_videos, len(list_distinct(flatten(list(distinct_tags)))) AS n_tags,
       TRY_CAST(sum(duration) AS BIGINT) AS total_duration, avg(duration) AS avg_duration,
       TRY_CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS viewCount,
       TRY_CAST(coalesce(sum(likeCount), 0) AS BIGINT) AS likeCount,
       TRY_CAST(coalesce(sum(dislikeCount), 0) AS BIGINT) AS dislikeCount,
       TRY_CAST(coalesce(sum(favoriteCount), 0) AS BIGINT) AS favoriteCount,
       TRY_CAST(coalesce(sum(commentCount), 0) AS BIGINT) AS commentCount
FROM videos JOIN video_categories USING (id)
GROUP BY category
