-- uses: tag_links
SELECT tag,
       (row_number() OVER (PARTITION BY tag ORDER BY jaccard DESC, n_shared DESC, partner))::INT
           AS place,
       partner AS related_tag, n_shared AS n_videos, jaccard
FROM tag_links
QUALIFY place <= 5
