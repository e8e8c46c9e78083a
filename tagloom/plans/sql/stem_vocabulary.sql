-- uses: filtered_tokens, word_stems
SELECT word, stem, count(*) AS n_videos
FROM filtered_tokens JOIN word_stems USING (word)
GROUP BY word, stem
