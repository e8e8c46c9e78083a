-- uses: videos, tag_links
SELECT tag AS tag_a, partner AS tag_b, n_shared AS n_videos, jaccard,
       n_shared * (SELECT count(*) FROM videos) / (n_tag * n_partner) AS lift
FROM tag_links
WHERE tag < partner
