-- uses: category_tag_totals
SELECT category, tag AS tags, n_videos FROM category_tag_totals ORDER BY category, tag
