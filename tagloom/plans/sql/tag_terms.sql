-- uses: tag_words, word_stems
-- Each tag's stems of two or more letters and their pairs of neighbours, repeats kept.
SELECT tag, unnest(if(follower IS NULL, [stem], [stem, stem || ' ' || follower])) AS term
FROM (
    SELECT tag, stem, lead(stem) OVER (PARTITION BY tag ORDER BY piece_no) AS follower
    FROM tag_words JOIN word_stems USING (word)
    WHERE len(stem) > 1
)
