-- uses: accepted_video_files
SELECT file_id, generate_subscripts(responses, 1)::INT AS response_no, unnest(responses) AS payload
FROM accepted_video_files
