-- uses: hits, videos
SELECT page_id, hit_no, run_id, video_id, id IS NOT NULL AS found, title, duration, viewCount
FROM hits LEFT JOIN videos ON id = video_id
