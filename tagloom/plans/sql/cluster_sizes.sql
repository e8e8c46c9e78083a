-- uses: assign_clusters
SELECT category_code, count(DISTINCT id) AS n_videos, count(DISTINCT stem) AS n_stems,
       count(*) AS n_rows, count(DISTINCT id) FILTER (n_clusters = 1) AS n_only
FROM (SELECT *, count(DISTINCT category_code) OVER (PARTITION BY id) AS n_clusters
      FROM assign_clusters)
GROUP BY category_code
