WITH RECURSIVE links AS (
    SELECT run_id, page_id, page_token, nullif(payload.nextPageToken, '') AS next_token,
           coalesce(len(payload.items), 0)::INT AS n_hits,
           max_results, least(max_results, max_per_request)::BIGINT AS per_page
    FROM search_pages JOIN search_runs USING (run_id)
    WHERE payload IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, page_token ORDER BY fetched_at DESC, page_id DESC
    ) = 1
), walk AS (
    SELECT *, 1 AS page_no, []::VARCHAR[] AS reached FROM links WHERE page_token IS NULL
    UNION ALL
    SELECT l.*, page_no + 1, list_append(reached, l.page_token)
    FROM walk w JOIN links l ON l.run_id = w.run_id AND l.page_token = w.next_token
    WHERE page_no * w.per_page < w.max_results AND NOT list_contains(reached, w.next_token)
)
SELECT run_id, page_no, page_id, n_hits,
       CASE WHEN page_no < max(page_no) OVER (PARTITION BY run_id) THEN NULL
            WHEN next_token IS NULL THEN 'complete'
            WHEN page_no * per_page >= max_results THEN 'limit'
            WHEN list_contains(reached, next_token) THEN 'loop'
            ELSE 'broken' END AS stop_reason
FROM walk
