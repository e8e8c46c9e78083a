-- Every non-null element of every delivered response, untouched.
SELECT response_id, item_no::INT AS item_no, keyword, fetched_at, landed_at,
       item.id, item.snippet.publishedAt, item.snippet.channelId, item.snippet.title,
       item.snippet.description, item.snippet.tags, item.contentDetails.duration,
       item.statistics.viewCount, item.statistics.likeCount, item.statistics.dislikeCount,
       item.statistics.favoriteCount, item.statistics.commentCount,
       item.topicDetails.topicCategories
FROM (
    SELECT *, unnest(payload.items) AS item, generate_subscripts(payload.items, 1) AS item_no
    FROM video_responses
)
WHERE item IS NOT NULL
