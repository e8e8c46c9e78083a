-- uses: videos
SELECT DISTINCT id, category
FROM videos JOIN video_labels ON id = video_id WHERE category IS NOT NULL
