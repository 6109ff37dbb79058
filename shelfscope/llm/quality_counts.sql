-- The base statistics of each document, and whether the base rules fail it.
-- uses: document_words, word_positions
WITH windows AS (
    SELECT
        doc_id,
        place,
        word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS run
    FROM word_positions
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_covered
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM windows
        QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1
    )
    GROUP BY doc_id
),
texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS text,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts JOIN document_words USING (doc_id) LEFT JOIN repeats USING (doc_id)
