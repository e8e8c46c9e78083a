-- uses: tag_links
WITH RECURSIVE nodes AS (
    SELECT tag, count(*) AS n_neighbours, sum(n_shared) AS strength, count(*) OVER () AS n_tags
    FROM tag_links
    GROUP BY tag
), scores(step, tag, score) AS (
    SELECT 0, tag, 1 / n_tags FROM nodes
    UNION ALL
    SELECT step + 1, partner, 0.15 / n_tags + 0.85 * sum(score * n_shared / strength)
    FROM scores JOIN nodes USING (tag) JOIN tag_links USING (tag)
    WHERE step < 20
    GROUP BY step, partner, n_tags
)
SELECT tag, n_neighbours, score FROM nodes JOIN scores USING (tag) WHERE step = 20
