-- uses: video_tags
SELECT id, tag_no, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS piece
FROM (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY tag))::INT AS tag_no,
           string_split(tag, ' ') AS pieces
    FROM video_tags
)
