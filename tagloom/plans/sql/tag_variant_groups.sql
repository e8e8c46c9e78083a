-- uses: video_tags, tag_totals, tag_words, word_stems
WITH signatures AS (
    SELECT tag, string_agg(DISTINCT stem, ' ' ORDER BY stem) AS signature
    FROM tag_words JOIN word_stems USING (word)
    GROUP BY tag
)
SELECT signature, count(DISTINCT tag) AS n_tags, count(DISTINCT id) AS n_videos,
       first(tag ORDER BY t.n_videos DESC, tag) AS main_tag, max(t.n_videos) AS main_tag_videos
FROM signatures JOIN tag_totals t USING (tag) JOIN video_tags USING (tag)
GROUP BY signature
