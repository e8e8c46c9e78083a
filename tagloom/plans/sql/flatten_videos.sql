-- uses: delivered_entries
SELECT * EXCLUDE (keyword, fetched_at, landed_at) FROM delivered_entries
