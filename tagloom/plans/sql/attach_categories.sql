-- uses: videos, video_categories
SELECT id, category, (count(category) OVER (PARTITION BY id))::INT AS n_categories, title, viewCount
FROM videos LEFT JOIN video_categories USING (id)
