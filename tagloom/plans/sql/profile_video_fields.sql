-- uses: typed_entries
WITH fields AS (
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date,
           unnest(['id', 'title', 'tags', 'topicCategories', 'duration', 'viewCount', 'likeCount',
                   'dislikeCount', 'favoriteCount', 'commentCount']) AS field_name,
           unnest([id, title, tags::VARCHAR, topics::VARCHAR, duration_text] || counter_texts)
               AS given,
           unnest([id = '', title = '', list_count(tags) < greatest(len(tags), 1),
                   list_count(topics) < greatest(len(topics), 1), duration IS NULL,
                   viewCount IS NULL, likeCount IS NULL, dislikeCount IS NULL,
                   favoriteCount IS NULL, commentCount IS NULL]) AS unusable
    FROM (SELECT DISTINCT * FROM typed_entries)
)
SELECT fetch_date, field_name, count(*) AS n_entries, count(*) FILTER (given IS NULL) AS n_missing,
       count(given) FILTER (unusable) AS n_invalid
FROM fields
GROUP BY fetch_date, field_name
