-- uses: copies
WITH observations AS (
    SELECT id, fetched_at, distinct_tags
    FROM copies
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY response_id DESC, item_no) = 1
), steps AS (
    SELECT *, row_number() OVER in_time AS step, lead(fetched_at) OVER in_time AS next_at
    FROM observations
    WINDOW in_time AS (PARTITION BY id ORDER BY fetched_at)
), tagged AS (
    SELECT *, step - row_number() OVER (PARTITION BY id, tag ORDER BY step) AS spell
    FROM (SELECT *, unnest(distinct_tags) AS tag FROM steps)
)
SELECT id, tag, min(fetched_at) AS valid_from, last(next_at ORDER BY step) AS valid_to,
       count(*) AS n_observations
FROM tagged
GROUP BY id, tag, spell
