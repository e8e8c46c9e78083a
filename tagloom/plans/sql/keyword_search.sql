-- uses: videos
SELECT id, title, (row_number() OVER (ORDER BY id))::INT AS place
FROM videos
WHERE list_bool_or([regexp_matches(text, '[pP][yY][tT][hH][oO][nN]')
                    FOR text IN list_prepend(title, tags)])
QUALIFY place <= 500
