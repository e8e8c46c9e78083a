-- uses: category_tag_totals
SELECT category, tag, avg_duration AS duration
FROM category_tag_totals
ORDER BY duration DESC NULLS LAST, category, tag
