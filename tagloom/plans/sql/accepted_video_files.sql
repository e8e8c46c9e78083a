-- The detail files that hold a JSON array, with its elements.
SELECT file_id, landed_at, from_json(document, '[{"items": [{
           "id": "VARCHAR",
           "snippet": {"publishedAt": "VARCHAR", "channelId": "VARCHAR", "title": "VARCHAR",
                       "description": "VARCHAR", "tags": ["VARCHAR"]},
           "contentDetails": {"duration": "VARCHAR"},
           "statistics": {"viewCount": "VARCHAR", "likeCount": "VARCHAR", "dislikeCount": "VARCHAR",
                          "favoriteCount": "VARCHAR", "commentCount": "VARCHAR"},
           "topicDetails": {"topicCategories": ["VARCHAR"]}
       }]}]') AS responses
FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM video_files)
WHERE json_type(document) = 'ARRAY'
