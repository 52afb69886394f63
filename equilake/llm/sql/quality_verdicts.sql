-- Each document's counts and verdict under the default quality rules, for DuckDB.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word = lag(word) OVER in_order AS stutters,
           count(*) OVER (PARTITION BY doc_id, word) AS uses,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(passage) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT DISTINCT doc_id, place + unnest(range(8)) AS place FROM repeated),
counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
           len(regexp_extract_all(body, '[0-9[:punct:]]')) AS n_non_letters,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           (SELECT count(*) FROM covered c WHERE c.doc_id = t.doc_id) AS n_repeat_words,
           (SELECT count(*) FROM windows w WHERE w.doc_id = t.doc_id AND stutters) AS n_stutters,
           (SELECT coalesce(max(uses), 0) FROM windows w WHERE w.doc_id = t.doc_id) AS n_top_word
    FROM texts t)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_stutters <= 3 * n_words
           AND 100 * n_top_word <= 35 * n_words AND 5 * n_symbols <= n_words
           AND 5 * n_capitals <= 2 * word_chars AND 2 * n_non_letters <= word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM counts
