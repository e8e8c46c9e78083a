-- uses: category_tag_totals
SELECT category, tag, total_duration AS duration
FROM category_tag_totals
QUALIFY row_number() OVER (PARTITION BY category ORDER BY total_duration ASC NULLS LAST, tag) = 1
