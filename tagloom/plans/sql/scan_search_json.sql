WITH parsed AS (
    SELECT file_id, from_json(document, '{
               "nextPageToken": "VARCHAR",
               "items": [{"id": {"videoId": "VARCHAR"}, "snippet": {"title": "VARCHAR"}}]
           }') AS page
    FROM (SELECT *, if(json_valid(body), body, NULL) AS document FROM search_files)
    WHERE json_type(document) = 'OBJECT'
)
SELECT file_id, hit_no::INT AS hit_no, hit.id.videoId AS video_id, hit.snippet.title,
       page.nextPageToken AS next_page_token
FROM (SELECT *, unnest(page.items) AS hit, generate_subscripts(page.items, 1) AS hit_no FROM parsed)
