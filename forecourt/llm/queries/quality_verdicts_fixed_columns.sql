WITH texts AS MATERIALIZED (
    SELECT
        doc_id,
        regexp_extract_all(text, '[^ \t-\r]+') AS words,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
repeated AS (
    FROM (
        SELECT doc_id, unnest(starts) AS start, unnest([words[i:i + 7] FOR i IN starts]) AS passage
        FROM (SELECT *, range(1, len(words) - 6) AS starts FROM texts)
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word_no) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word_no FROM repeated)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
