-- uses: tag_words
-- Porter's 1980 rules. Y is a y that acts as a consonant, so a stem's measure is its number of
-- vowels followed by a consonant.
WITH rules AS (
    SELECT MAP {
               'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
               'abli': 'able', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous',
               'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive',
               'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'
           } AS step_2,
           MAP {
               'icate': 'ic', 'ative': '', 'alize': 'al', 'iciti': 'ic', 'ical': 'ic', 'ful': '',
               'ness': ''
           } AS step_3,
           '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ion|ou|ism|ate|iti|ous|ive|ize)$'
               AS step_4,
           '[aeiouy][^aeiouy]' AS measure_over_0,
           '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]' AS measure_over_1,
           '^[^aeiouy]+[aeiouy][^aeiouywxY]$' AS one_short_syllable
), after_1a AS MATERIALIZED (
    SELECT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS marked,
           CASE WHEN regexp_matches(marked, '(sses|ies)$') THEN marked[:-3]
                WHEN regexp_matches(marked, '[^s]s$') THEN marked[:-2]
                ELSE marked END AS w
    FROM (SELECT DISTINCT word FROM tag_words)
), after_1b(word, rest, w) AS MATERIALIZED (
    SELECT word, regexp_replace(w, '(ed|ing)$', '') AS rest,
           CASE WHEN w LIKE '%eed' THEN if(regexp_matches(w[:-4], measure_over_0), w[:-2], w)
                WHEN rest = w OR NOT regexp_matches(rest, '[aeiouy]') THEN w
                WHEN regexp_matches(rest, '(at|bl|iz)$') OR regexp_matches(rest, one_short_syllable)
                    THEN rest || 'e'
                WHEN regexp_matches(rest, '[^aeiouylsz]$') AND lower(rest[-1]) = rest[-2]
                    THEN rest[:-2]
                ELSE rest END
    FROM after_1a, rules
), after_1c(word, w) AS MATERIALIZED (
    SELECT word, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') FROM after_1b
), after_2(word, ending_2, rest_2, w) AS MATERIALIZED (
    SELECT word, regexp_extract(w, '(' || array_to_string(map_keys(step_2), '|') || ')$') AS ending,
           left(w, len(w) - len(ending)) AS rest,
           if(ending <> '' AND regexp_matches(rest, measure_over_0), rest || step_2[ending], w)
    FROM after_1c, rules
), after_3(word, ending_3, rest_3, w) AS MATERIALIZED (
    SELECT word, regexp_extract(w, '(' || array_to_string(map_keys(step_3), '|') || ')$') AS ending,
           left(w, len(w) - len(ending)) AS rest,
           if(ending <> '' AND regexp_matches(rest, measure_over_0), rest || step_3[ending], w)
    FROM after_2, rules
), after_4(word, rest, w) AS MATERIALIZED (
    SELECT word, regexp_replace(w, step_4, '') AS rest,
           if(regexp_matches(rest, measure_over_1) AND NOT regexp_matches(w, '[^st]ion$'), rest, w)
    FROM after_3, rules
), after_5a(word, w) AS MATERIALIZED (
    SELECT word, if(w LIKE '%e' AND regexp_matches(w[:-2], measure_over_0)
                    AND NOT regexp_matches(w[:-2], one_short_syllable), w[:-2], w)
    FROM after_4, rules
)
SELECT word,
       CASE WHEN len(word) <= 2 THEN word
            WHEN w LIKE '%ll' AND regexp_matches(w, measure_over_1) THEN lower(w[:-2])
            ELSE lower(w) END AS stem
FROM after_5a, rules
