-- uses: accepted_video_files, clean_videos
WITH loaded AS (
    SELECT file_id, search_file_id,
           if(landed_at < TIMESTAMPTZ '2024-03-10 00:00:00+00', 1, 2) AS number
    FROM video_files SEMI JOIN accepted_video_files USING (file_id)
    WHERE landed_at < TIMESTAMPTZ '2024-03-20 00:00:00+00'
),
cleaned AS (SELECT id, number FROM clean_videos JOIN loaded USING (file_id)),
items(dataset, item_id, n_rows, retired_after) AS (
    SELECT 'video', file_id, 1, number FROM video_files LEFT JOIN loaded USING (file_id)
    UNION ALL
    SELECT 'search', s.file_id, 1, min(number)
    FROM search_files s LEFT JOIN loaded ON search_file_id = s.file_id GROUP BY s.file_id
    UNION ALL
    SELECT 'cleaned', n, (SELECT count(*) FROM cleaned WHERE number = n), n FROM range(1, 3) t(n)
    UNION ALL
    SELECT 'lake', n, (SELECT count(DISTINCT id) FROM cleaned WHERE number <= n), nullif(n + 1, 3)
    FROM range(1, 3) t(n)
)
SELECT dataset, item_id, n_rows, retired_after::INT AS retired_after,
       if(retired_after IS NULL, n_rows, 0) AS n_left
FROM items
