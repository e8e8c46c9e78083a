-- Every element of every distinct search page.
SELECT page_id, run_id, fetched_at, hit_no::INT AS hit_no, hit.id.videoId AS video_id
FROM (
    SELECT *, unnest(payload.items) AS hit, generate_subscripts(payload.items, 1) AS hit_no
    FROM (SELECT DISTINCT * FROM search_pages)
)
