-- uses: video_tags, tag_words
SELECT id, word, count(*) AS n_uses FROM video_tags JOIN tag_words USING (tag) GROUP BY id, word
