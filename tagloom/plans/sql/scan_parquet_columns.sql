-- uses: videos
SELECT id, duration, viewCount FROM videos
