-- uses: tag_totals, first_load
SELECT tag, coalesce(n_before, 0) AS n_before, coalesce(t.n_videos, 0) AS n_videos,
       total_duration AS duration, if(t.n_videos IS NULL, 0, viewCount) AS viewCount
FROM tag_totals t
FULL JOIN (
    SELECT tag, count(*) AS n_before
    FROM (SELECT unnest(distinct_tags) AS tag FROM first_load)
    GROUP BY tag
) USING (tag)
