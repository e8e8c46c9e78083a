-- uses: assign_clusters, cluster_top_words
WITH RECURSIVE turns AS (
    SELECT category_code,
           (row_number() OVER (ORDER BY count(*) DESC, min(stem), category_code))::INT AS turn,
           (SELECT list(word ORDER BY place) FROM cluster_top_words t
            WHERE t.category_code = a.category_code) AS candidates
    FROM assign_clusters a
    GROUP BY category_code
), choices AS (
    SELECT 0 AS turn, []::VARCHAR[] AS taken
    UNION ALL
    SELECT t.turn, list_append(taken, [w FOR w IN candidates IF NOT list_contains(taken, w)][1])
    FROM choices c JOIN turns t ON t.turn = c.turn + 1
)
SELECT t.category_code, turn, taken[-1] AS category, score
FROM turns t JOIN choices USING (turn)
LEFT JOIN cluster_top_words w ON w.category_code = t.category_code AND word = taken[-1]
