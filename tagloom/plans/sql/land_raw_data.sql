-- uses: hits, answers
SELECT page_id, hit_no, video_id, response_id, n_items
FROM hits LEFT JOIN answers USING (page_id, video_id)
QUALIFY row_number() OVER (
    PARTITION BY page_id, hit_no ORDER BY answered_at DESC, response_id DESC
) = 1
