-- uses: copies, tag_words, word_stems, stem_centres
SELECT id, category_code, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT stem) AS n_stems
FROM (SELECT id, fetched_at, unnest(distinct_tags) AS tag FROM copies)
JOIN tag_words USING (tag) JOIN word_stems USING (word) JOIN stem_centres USING (stem)
GROUP BY id, category_code
