-- uses: videos_per_tag, tag_with_most_videos, tag_with_least_videos, avg_video_duration_per_tag
-- uses: most_video_time_tag, least_video_time_tag, engagement_per_tag
SELECT 'videos_per_tag' AS metric, * RENAME (tags AS tag) FROM videos_per_tag
UNION ALL BY NAME
SELECT 'tag_with_most_videos' AS metric, * RENAME (tags AS tag) FROM tag_with_most_videos
UNION ALL BY NAME
SELECT 'tag_with_least_videos' AS metric, * RENAME (tags AS tag) FROM tag_with_least_videos
UNION ALL BY NAME
SELECT 'avg_video_duration_per_tag' AS metric, * FROM avg_video_duration_per_tag
UNION ALL BY NAME
SELECT 'most_video_time_tag' AS metric, * FROM most_video_time_tag
UNION ALL BY NAME
SELECT 'least_video_time_tag' AS metric, * FROM least_video_time_tag
UNION ALL BY NAME
SELECT 'engagement_per_tag' AS metric, * RENAME (tags AS tag) FROM engagement_per_tag
