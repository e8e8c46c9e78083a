-- uses: copies, video_tags
WITH changes AS (
    SELECT id,
           last(viewCount ORDER BY fetched_at, response_id, item_no)
               - first(viewCount ORDER BY fetched_at, response_id, item_no) AS gain,
           (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 86400e6 AS span
    FROM copies
    WHERE viewCount IS NOT NULL
    GROUP BY id
    HAVING span > 0
)
SELECT tag, count(*) AS n_videos, count(*) FILTER (gain < 0) AS n_falling,
       TRY_CAST(sum(gain) AS BIGINT) AS view_gain, sum(gain) / sum(span) AS gain_per_day
FROM changes JOIN video_tags USING (id)
GROUP BY tag
