-- uses: assign_clusters
SELECT clustered.category_code, worded.word, count(*) AS score
FROM assign_clusters clustered JOIN assign_clusters worded USING (id)
GROUP BY ALL
