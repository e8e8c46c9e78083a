-- uses: typed_file_entries
SELECT file_id, id, coalesce(tag, 'unknown-marker') AS tag,
       unnest(if(len(topics) > 0, topics, [NULL])) AS topic, duration,
       viewCount, likeCount, dislikeCount, favoriteCount, commentCount
FROM (SELECT *, unnest(if(len(tags) > 0, tags, [NULL])) AS tag FROM typed_file_entries)
WHERE id IS NOT NULL
