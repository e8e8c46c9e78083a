-- uses: tag_totals
SELECT tag, avg_duration AS duration FROM tag_totals ORDER BY duration DESC NULLS LAST, tag
