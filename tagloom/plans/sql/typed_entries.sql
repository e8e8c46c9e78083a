-- uses: delivered_entries
-- The entries with their length in parts and in seconds, and their counters as numbers.
WITH written AS (
    SELECT *, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?'
              || '(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)(?:\.[0-9]+)?S)?)?$' AS pattern,
           [TRY_CAST('0' || part AS BIGINT)::HUGEINT
            FOR part IN string_split(regexp_replace(duration, pattern, '\1,\2,\3,\4,\5'), ',')
            IF regexp_matches(duration, pattern)] AS parts
    FROM delivered_entries
)
SELECT * EXCLUDE (pattern, duration, viewCount, likeCount, dislikeCount,
                  favoriteCount, commentCount),
       topicCategories AS topics, duration AS duration_text,
       [viewCount, likeCount, dislikeCount, favoriteCount, commentCount] AS counter_texts,
       TRY_CAST(parts[1] * 604800 + parts[2] * 86400 + parts[3] * 3600 + parts[4] * 60 + parts[5]
                AS BIGINT) AS duration,
       TRY_CAST(regexp_extract(COLUMNS('Count$'), '^[0-9]+$') AS BIGINT)
FROM written
