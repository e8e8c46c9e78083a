-- uses: copies
SELECT id, response_id, fetched_at, title, tags, viewCount,
       min(fetched_at) OVER (PARTITION BY id) AS first_seen
FROM copies
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, item_no) = 1
