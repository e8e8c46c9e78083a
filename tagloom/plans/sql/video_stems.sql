-- uses: filtered_tokens, word_stems
SELECT id, stem, min(word) AS word
FROM filtered_tokens JOIN word_stems USING (word) GROUP BY id, stem
