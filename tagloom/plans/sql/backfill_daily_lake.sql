-- uses: copies
SELECT fetch_date, id, response_id, title, tags, topics, duration,
       viewCount, likeCount, dislikeCount, favoriteCount, commentCount,
       CASE WHEN bool_and(is_early) OVER (PARTITION BY fetch_date) THEN 'untouched'
            WHEN bool_or(is_early) OVER (PARTITION BY fetch_date) THEN 'rebuilt'
            ELSE 'added' END AS partition_state
FROM (
    SELECT *, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
           landed_at < TIMESTAMPTZ '2024-03-15 00:00:00+00' AS is_early
    FROM copies
)
QUALIFY precedence = min(precedence) OVER (PARTITION BY fetch_date, id)
