-- uses: video_tags, tag_totals
-- Every two tags that share at least two videos, both ways.
WITH shared AS (
    SELECT a.tag, b.tag AS partner, count(*) AS n_shared
    FROM video_tags a JOIN video_tags b ON a.id = b.id AND a.tag <> b.tag
    GROUP BY a.tag, b.tag
    HAVING count(*) >= 2
)
SELECT s.*, a.n_videos AS n_tag, b.n_videos AS n_partner,
       n_shared / (a.n_videos + b.n_videos - n_shared) AS jaccard
FROM shared s JOIN tag_totals a ON a.tag = s.tag JOIN tag_totals b ON b.tag = s.partner
