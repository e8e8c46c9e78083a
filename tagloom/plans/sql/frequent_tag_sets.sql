-- uses: videos, video_tags
WITH RECURSIVE carriers(id, tags, n_videos) AS (
    SELECT id, []::VARCHAR[], count(*) OVER () FROM videos
    UNION ALL
    SELECT id, list_append(tags, tag), count(*) OVER (PARTITION BY tags, tag) AS n
    FROM carriers JOIN video_tags USING (id)
    WHERE len(tags) < 4 AND (len(tags) = 0 OR tag > tags[-1])
    QUALIFY n >= 5 AND 1000 * n >= (SELECT count(*) FROM videos)
)
SELECT DISTINCT tags, len(tags)::INT AS n_tags, n_videos,
       n_videos / (SELECT count(*) FROM videos) AS support
FROM carriers
WHERE len(tags) >= 2
