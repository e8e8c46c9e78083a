-- uses: copies
SELECT DISTINCT response_id, item_no, id, duration_text,
       if(duration IS NULL, NULL, 7 * parts[1] + parts[2])::BIGINT AS days,
       if(duration IS NULL, NULL, parts[3])::BIGINT AS hours,
       if(duration IS NULL, NULL, parts[4])::BIGINT AS minutes,
       if(duration IS NULL, NULL, parts[5])::BIGINT AS seconds,
       duration
FROM copies
