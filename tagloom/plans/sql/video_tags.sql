-- uses: videos
SELECT id, unnest(distinct_tags) AS tag, title, channelId, publishedAt, duration,
       viewCount, likeCount, dislikeCount, favoriteCount, commentCount
FROM videos
