-- uses: tag_totals
SELECT tag, total_duration AS duration FROM tag_totals ORDER BY duration ASC NULLS LAST, tag LIMIT 1
