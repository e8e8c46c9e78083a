-- uses: hits
WITH found AS (
    SELECT keyword, video_id, count(*) OVER (PARTITION BY keyword) AS n
    FROM (SELECT DISTINCT keyword, video_id FROM hits JOIN search_runs USING (run_id))
    WHERE video_id IS NOT NULL
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.n AS n_a, b.n AS n_b,
       count(*) AS n_shared, count(*) / (a.n + b.n - count(*)) AS jaccard
FROM found a JOIN found b ON a.video_id = b.video_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n, b.n
