-- uses: tag_totals, tag_links
WITH RECURSIVE reach(tag, relative) AS (
    SELECT tag, tag FROM tag_totals
    UNION
    SELECT r.tag, partner
    FROM reach r JOIN tag_links l ON l.tag = r.relative
    WHERE 5 * n_shared >= n_tag + n_partner - n_shared
)
SELECT r.tag, first(relative ORDER BY n_videos DESC, relative) AS family, count(*) AS family_size
FROM reach r JOIN tag_totals t ON t.tag = r.relative
GROUP BY r.tag
