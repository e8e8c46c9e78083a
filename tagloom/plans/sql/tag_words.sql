-- uses: copies
-- The words that count in every tag on any copy.
WITH split AS (
    SELECT tag, string_split(tag, ' ') AS pieces
    FROM (SELECT DISTINCT unnest(distinct_tags) AS tag FROM copies)
), cleaned AS (
    SELECT tag, generate_subscripts(pieces, 1) AS piece_no,
           lower(regexp_replace(unnest(pieces), '[^A-Za-z]', '', 'g')) AS word
    FROM split
)
SELECT * FROM cleaned ANTI JOIN stop_words USING (word) WHERE word NOT IN ('', 'python')
