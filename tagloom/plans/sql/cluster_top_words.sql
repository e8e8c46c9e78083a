-- uses: cluster_word_scores
SELECT category_code,
       (row_number() OVER (PARTITION BY category_code ORDER BY score DESC, word))::INT AS place,
       word, score
FROM cluster_word_scores
QUALIFY place <= 4
