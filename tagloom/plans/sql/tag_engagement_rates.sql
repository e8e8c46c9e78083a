-- uses: video_tags
SELECT tag, count(*) AS n_videos, median(viewCount::DOUBLE) AS median_views,
       sum(likeCount) FILTER (viewCount IS NOT NULL)
           / nullif(sum(viewCount) FILTER (likeCount IS NOT NULL), 0) AS like_rate,
       sum(commentCount) FILTER (viewCount IS NOT NULL)
           / nullif(sum(viewCount) FILTER (commentCount IS NOT NULL), 0) AS comment_rate,
       sum(likeCount) FILTER (dislikeCount IS NOT NULL)
           / nullif(sum(likeCount::HUGEINT + dislikeCount), 0) AS approval
FROM video_tags
GROUP BY tag
