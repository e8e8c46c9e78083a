-- uses: videos, video_tags, tag_terms
WITH counts AS (
    SELECT id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM video_tags JOIN tag_terms USING (tag)
    GROUP BY id, term
), products AS (
    SELECT *, tf * (ln((1 + (SELECT count(*) FROM videos)) / (1 + df)) + 1) AS product FROM counts
)
SELECT id, term, tf, df, product / sqrt(sum(product * product) OVER (PARTITION BY id)) AS weight
FROM products
