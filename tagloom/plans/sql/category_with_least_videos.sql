-- uses: category_tag_totals
SELECT category, tag AS tags, n_videos
FROM category_tag_totals
QUALIFY row_number() OVER (PARTITION BY category ORDER BY n_videos ASC, tag) = 1
