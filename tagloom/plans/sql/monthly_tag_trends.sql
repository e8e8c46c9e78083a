-- uses: video_tags
WITH dated AS (
    SELECT tag, left(publishedAt, 7) AS publish_month,
           count(DISTINCT id) OVER (PARTITION BY left(publishedAt, 7)) AS n_published
    FROM video_tags
    WHERE regexp_matches(publishedAt, '^[0-9]{4}-(0[1-9]|1[0-2])')
), monthly AS (
    SELECT tag, publish_month, count(*) AS n_videos, count(*) / n_published AS share,
           publish_month[:4]::INT * 12 + publish_month[6:]::INT AS month_no
    FROM dated
    GROUP BY tag, publish_month, n_published
)
SELECT m.tag, m.publish_month, m.n_videos, m.share, m.n_videos - coalesce(b.n_videos, 0) AS delta,
       (sum(m.n_videos) OVER (PARTITION BY m.tag ORDER BY m.month_no))::BIGINT AS running_videos
FROM monthly m LEFT JOIN monthly b ON b.tag = m.tag AND b.month_no = m.month_no - 1
