-- uses: videos_per_category, category_with_most_videos, category_with_least_videos
-- uses: avg_video_duration_per_category, most_video_time_category, least_video_time_category
SELECT 'videos_per_category' AS metric, * RENAME (tags AS tag) FROM videos_per_category
UNION ALL BY NAME
SELECT 'category_with_most_videos' AS metric, * RENAME (tags AS tag) FROM category_with_most_videos
UNION ALL BY NAME
SELECT 'category_with_least_videos' AS metric, * RENAME (tags AS tag)
FROM category_with_least_videos
UNION ALL BY NAME
SELECT 'avg_video_duration_per_category' AS metric, * FROM avg_video_duration_per_category
UNION ALL BY NAME
SELECT 'most_video_time_category' AS metric, * FROM most_video_time_category
UNION ALL BY NAME
SELECT 'least_video_time_category' AS metric, * FROM least_video_time_category
