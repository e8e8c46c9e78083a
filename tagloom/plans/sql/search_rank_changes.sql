-- uses: hits, follow_page_chains
WITH rankings AS (
    SELECT run_id, video_id,
           (row_number() OVER (PARTITION BY run_id ORDER BY min([page_no, hit_no])))::INT AS place
    FROM follow_page_chains JOIN hits USING (run_id, page_id)
    WHERE video_id IS NOT NULL
    GROUP BY run_id, video_id
), compared AS (
    SELECT run_id, keyword,
           lag(run_id) OVER (PARTITION BY keyword ORDER BY started_at, run_id) AS previous_run_id
    FROM search_runs
    WHERE run_id IN (SELECT run_id FROM rankings)
    QUALIFY previous_run_id IS NOT NULL
), places AS (
    SELECT c.run_id, video_id, keyword, previous_run_id,
           max(place) FILTER (r.run_id = c.run_id) AS place,
           max(r.place) FILTER (r.run_id = previous_run_id) AS previous_place
    FROM compared c JOIN rankings r ON r.run_id IN (c.run_id, previous_run_id)
    GROUP BY c.run_id, video_id, keyword, previous_run_id
)
SELECT *, CASE WHEN previous_place IS NULL THEN 'entered'
               WHEN place IS NULL THEN 'left'
               WHEN place < previous_place THEN 'up'
               WHEN place > previous_place THEN 'down'
               ELSE 'same' END AS movement
FROM places
