-- uses: hits
SELECT page_id, hit_no, video_id FROM hits
