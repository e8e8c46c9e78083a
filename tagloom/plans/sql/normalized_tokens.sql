-- uses: tag_tokens
SELECT piece, lower(regexp_replace(piece, '[^A-Za-z]', '', 'g')) AS word, count(*) AS n_uses
FROM tag_tokens
GROUP BY piece
