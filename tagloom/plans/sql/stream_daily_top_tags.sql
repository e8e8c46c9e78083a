-- uses: copies
SELECT fetch_date,
       (row_number() OVER (PARTITION BY fetch_date ORDER BY count(DISTINCT id) DESC, tag))::INT
           AS place,
       tag, count(DISTINCT id) AS n_videos
FROM (
    SELECT id, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, unnest(distinct_tags)
        AS tag
    FROM copies
)
GROUP BY fetch_date, tag
QUALIFY place <= 10
