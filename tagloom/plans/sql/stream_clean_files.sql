-- uses: clean_videos
SELECT clean_videos.*, make_timestamp(epoch_us(landed_at))::DATE AS landed_date
FROM clean_videos JOIN video_files USING (file_id)
