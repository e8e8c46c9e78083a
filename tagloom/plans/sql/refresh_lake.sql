-- uses: copies
SELECT id, response_id, title, tags, duration, viewCount
FROM copies
WHERE landed_at >= TIMESTAMPTZ '2024-03-15 00:00:00+00'
QUALIFY precedence = min(precedence) OVER (PARTITION BY id)
