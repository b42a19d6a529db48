-- The measurements by grouping words and lines, and the standard policy spelled out.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n_covered
    FROM (FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1), range(3) AS steps (step)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([line FOR line IN lines IF regexp_matches(line, '[.!?"][ \t\r]*$')]) AS n_finished_lines,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits
    FROM texts LEFT JOIN repeats USING (row_no)
), judged AS (
    SELECT *, [
        IF(n_words < 50, 'few_words', NULL),
        IF(n_repeat_words > 0.5 * n_words, 'repeated_phrases', NULL),
        IF(n_symbols > 0.1 * n_words, 'many_symbols', NULL),
        IF(n_dup_lines > 0.5 * n_lines, 'repeated_lines', NULL),
        IF(word_chars < 3 * n_words, 'short_words', NULL),
        IF(word_chars > 10 * n_words, 'long_words', NULL),
        IF(n_capitals > 0.5 * word_chars, 'mostly_capitals', NULL),
        IF(n_digits > 0.25 * word_chars, 'many_digits', NULL),
        IF(n_dup_lines > 0.3 * n_lines, 'some_repeated_lines', NULL),
        IF(n_finished_lines < 0.5 * n_lines, 'unfinished_lines', NULL),
        IF(n_words > 100000, 'very_many_words', NULL)
    ] AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_count(failures[1:2]) > 0 AS base_failed,
    list_count(failures[1:8]) = 0 AS kept,
    n_lines, n_finished_lines, n_capitals, n_digits,
    list_sum([IF(failures[place + 1] IS NULL, 0, 1 << place) FOR place IN range(11)])::BIGINT AS failed_bits,
    2 AS policy_version,
    coalesce(list_aggregate(failures[1:8], 'string_agg', ','), '') AS failed_rules
FROM judged
