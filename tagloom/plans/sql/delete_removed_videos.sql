-- uses: copies, videos, video_categories
WITH reports AS (
    SELECT requested_id AS id, max(fetched_at) AS gone_at
    FROM video_responses
    WHERE len(payload.items) = 0
    GROUP BY requested_id
)
SELECT id, response_id, viewCount,
       (SELECT count(*) FROM video_categories c WHERE c.id = v.id)::INT AS n_categories,
       gone_at IS NOT NULL AS was_gone
FROM videos v LEFT JOIN reports USING (id)
WHERE gone_at IS NULL OR gone_at <= (SELECT max(fetched_at) FROM copies c WHERE c.id = v.id)
