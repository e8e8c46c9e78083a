-- uses: word_stems
-- The preset centre nearest to each stem.
WITH distances AS (
    SELECT stem, category_code,
           sum(weight * weight) + if(len(stem) > 1, 1 - 2 * sum(if(term = stem, weight, 0)), 0)
               AS distance
    FROM (SELECT DISTINCT stem FROM word_stems), preset_centres
    GROUP BY stem, category_code
    QUALIFY distance <= min(distance) OVER (PARTITION BY stem) + 1e-12
)
SELECT stem, min(category_code) AS category_code, arg_min(distance, category_code) AS distance
FROM distances
GROUP BY stem
