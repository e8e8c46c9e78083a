-- uses: tag_totals
SELECT tag AS tags, n_videos FROM tag_totals ORDER BY n_videos ASC, tag LIMIT 1
