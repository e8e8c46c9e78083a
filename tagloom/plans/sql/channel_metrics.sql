-- uses: videos, video_tags
WITH habits AS (
    SELECT channelId, count(*) AS n_tags, first(tag ORDER BY n DESC, tag) AS top_tag
    FROM (SELECT channelId, tag, count(*) AS n FROM video_tags GROUP BY channelId, tag)
    GROUP BY channelId
)
SELECT channelId AS channel_id, count(*) AS n_videos, n_tags,
       TRY_CAST(sum(duration) AS BIGINT) AS total_duration, avg(duration) AS avg_duration,
       TRY_CAST(coalesce(sum(viewCount), 0) AS BIGINT) AS viewCount, top_tag,
       first(id ORDER BY videos.viewCount DESC NULLS LAST, id) AS top_video
FROM videos JOIN habits USING (channelId)
GROUP BY channelId, n_tags, top_tag
