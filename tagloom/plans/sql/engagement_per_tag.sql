-- uses: tag_totals
SELECT tag AS tags, viewCount, likeCount, dislikeCount, favoriteCount, commentCount
FROM tag_totals
ORDER BY tag
