-- uses: hits, answers
SELECT DISTINCT h.page_id, h.video_id, response_id,
       epoch_us(answered_at) - epoch_us(fetched_at) AS wait_micros, n_items
FROM hits h
LEFT JOIN answers a
       ON a.page_id = h.page_id AND a.video_id = h.video_id
      AND epoch_us(answered_at) - epoch_us(fetched_at) BETWEEN 0 AND 3600000000
WHERE h.video_id IS NOT NULL
