-- uses: dedupe_videos, first_load
SELECT v.*, CASE WHEN f.id IS NULL THEN 'inserted'
                 WHEN f.response_id <> v.response_id THEN 'updated'
                 ELSE 'kept' END AS outcome
FROM dedupe_videos v LEFT JOIN first_load f ON f.id = v.id
