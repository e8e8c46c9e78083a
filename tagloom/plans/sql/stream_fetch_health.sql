SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, keyword,
       count(*) AS n_responses,
       count(*) FILTER (payload IS NULL) AS n_failed,
       count(*) FILTER (payload IS NOT NULL AND coalesce(len(payload.items), 0) = 0) AS n_empty,
       count(*) FILTER (lag_micros > 3600000000) AS n_late
FROM (SELECT DISTINCT *, epoch_us(landed_at) - epoch_us(fetched_at) AS lag_micros
      FROM video_responses)
WHERE lag_micros <= 48 * 3600000000
GROUP BY ALL
