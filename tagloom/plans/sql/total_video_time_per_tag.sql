-- uses: tag_totals
SELECT tag, total_duration AS duration, n_timed FROM tag_totals
