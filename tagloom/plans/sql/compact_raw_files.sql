-- uses: file_responses
SELECT file_id, response_no,
       coalesce([item.id FOR item IN payload.items], []) AS ids,
       coalesce([item.snippet.title FOR item IN payload.items], []) AS titles,
       coalesce(flatten([coalesce(item.snippet.tags, []) FOR item IN payload.items]), []) AS tags
FROM file_responses
