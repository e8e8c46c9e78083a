-- uses: video_tags
SELECT id, tag, duration, viewCount, likeCount, dislikeCount, favoriteCount, commentCount
FROM video_tags
