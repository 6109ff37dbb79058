-- The words of each document that no repeated window of 35 words covers.
-- uses: word_positions
WITH windows AS (
    SELECT
        *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM word_positions
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS starts_repeat
    FROM windows
),
judged AS (
    SELECT
        *,
        bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
            AS removed
    FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
