-- uses: videos
SELECT id, coalesce(tag, 'unknown-marker') AS tag,
       unnest(if(len(topics) > 0, topics, [NULL])) AS topic
FROM (SELECT id, topics, unnest(if(len(tags) > 0, tags, [NULL])) AS tag FROM videos)
