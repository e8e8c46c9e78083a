-- The distinct responses that did not fail.
SELECT DISTINCT page_id, requested_id AS video_id, response_id, fetched_at AS answered_at,
       coalesce(len(payload.items), 0)::INT AS n_items
FROM video_responses
WHERE payload IS NOT NULL
