-- uses: videos, tfidf_weights
WITH lengths AS (
    SELECT category_code, sum(weight * weight) AS squared FROM preset_centres GROUP BY category_code
), distances AS (
    SELECT id, l.category_code,
           squared + sum(v.weight * (v.weight - 2 * coalesce(c.weight, 0))) AS distance
    FROM tfidf_weights v CROSS JOIN lengths l
    LEFT JOIN preset_centres c ON c.category_code = l.category_code AND c.term = v.term
    GROUP BY id, l.category_code, squared
    QUALIFY distance <= min(distance) OVER (PARTITION BY id) + 1e-12
)
SELECT id, min(category_code) AS category_code, arg_min(distance, category_code) AS distance
FROM videos LEFT JOIN distances USING (id)
GROUP BY id
