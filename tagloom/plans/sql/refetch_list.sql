-- uses: hits, videos
SELECT video_id, count(DISTINCT h.page_id) AS n_pages, min(h.fetched_at) AS first_seen,
       count(DISTINCT response_id) AS n_requests,
       CASE WHEN n_requests = 0 THEN 'never_requested'
            WHEN bool_and(payload IS NULL) THEN 'failed'
            ELSE 'not_returned' END AS reason
FROM hits h LEFT JOIN video_responses ON requested_id = video_id
WHERE video_id IS NOT NULL AND video_id NOT IN (SELECT id FROM videos)
GROUP BY video_id
