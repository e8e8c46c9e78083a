-- uses: typed_entries
-- The entries with an id. Of a video's copies, the one with the lowest precedence is kept.
SELECT *,
       row_number() OVER (
           PARTITION BY id ORDER BY viewCount DESC NULLS LAST, response_id DESC, item_no
       ) AS precedence,
       list_distinct([coalesce(tag, 'unknown-marker') FOR tag IN if(len(tags) > 0, tags, [NULL])])
           AS distinct_tags
FROM typed_entries
WHERE id IS NOT NULL
