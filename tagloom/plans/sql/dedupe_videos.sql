-- uses: videos
SELECT id, response_id, title, tags, topics, duration,
       viewCount, likeCount, dislikeCount, favoriteCount, commentCount
FROM videos
