-- uses: video_tags
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY viewCount DESC, id))::INT AS place,
       id, title, viewCount,
       viewCount / nullif(sum(viewCount) OVER (PARTITION BY tag), 0) AS view_share
FROM video_tags
WHERE viewCount IS NOT NULL
QUALIFY place <= 3
