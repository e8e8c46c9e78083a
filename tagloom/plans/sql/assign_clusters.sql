-- uses: video_stems, stem_centres
SELECT id, stem, word, category_code, distance FROM video_stems JOIN stem_centres USING (stem)
