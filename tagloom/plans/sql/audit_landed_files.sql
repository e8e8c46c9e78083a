WITH files AS (
    SELECT 'search' AS dataset, file_id, body, 'OBJECT' AS shape,
           EXISTS (FROM video_files v WHERE v.search_file_id = s.file_id) AS paired
    FROM search_files s
    UNION ALL
    SELECT 'video', file_id, body, 'ARRAY',
           EXISTS (FROM search_files s WHERE v.search_file_id = s.file_id)
    FROM video_files v
), checked AS (
    SELECT *, if(json_valid(body), body, NULL) AS document,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
                WHEN document IS NULL THEN 'malformed'
                WHEN json_type(document, '$.error') <> 'NULL' THEN 'error'
                WHEN json_type(document) <> shape THEN 'wrong_shape'
                ELSE 'ok' END AS status
    FROM files
)
SELECT dataset, file_id, status, coalesce(strlen(body), 0) AS n_bytes,
       CASE WHEN status <> 'ok' THEN NULL
            WHEN dataset = 'video' THEN json_array_length(document)
            ELSE coalesce(json_array_length(document, '$.items'), 0) END::INT AS n_records,
       if(status = 'ok', nullif(min(file_id) OVER (PARTITION BY dataset, body), file_id), NULL)
           AS repeat_of,
       paired
FROM checked
