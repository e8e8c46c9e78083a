-- uses: tag_totals
SELECT tag, n_videos, avg_duration AS duration,
       viewCount, likeCount, dislikeCount, favoriteCount, commentCount
FROM tag_totals
