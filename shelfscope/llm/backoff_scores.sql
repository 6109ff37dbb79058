-- Each document's stupid-backoff score under the trigram counts of all other documents.
-- uses: word_positions
WITH ngrams AS (
    SELECT * FROM (
        SELECT
            doc_id, place, unnest([0, 1, 2, 3]) AS n, unnest(['', word, bigram, trigram]) AS ngram
        FROM (
            SELECT
                *,
                lag(word) OVER earlier || ' ' || word AS bigram,
                lag(word, 2) OVER earlier || ' ' || lag(word) OVER earlier || ' ' || word AS trigram
            FROM word_positions
            WINDOW earlier AS (PARTITION BY doc_id ORDER BY place)
        )
    )
    WHERE ngram IS NOT NULL
),
counted AS (
    SELECT
        doc_id, place, n,
        count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS elsewhere
    FROM ngrams
),
estimates AS (
    SELECT doc_id, place, n, 1 / (elsewhere + 1) AS ratio FROM counted WHERE n = 0
    UNION ALL
    SELECT whole.doc_id, whole.place, whole.n, whole.elsewhere / context.elsewhere
    FROM counted AS whole
    JOIN counted AS context
        ON context.doc_id = whole.doc_id
        AND context.n = whole.n - 1
        AND context.place = whole.place - (whole.n > 1)::INT
    WHERE whole.elsewhere > 0
),
scored AS (
    SELECT doc_id, max(n) AS matched, least(place, 3) - max(n) AS steps, arg_max(ratio, n) AS ratio
    FROM estimates
    GROUP BY doc_id, place
)
SELECT
    doc_id,
    count(ratio) AS n_words,
    count(*) FILTER (steps > 0) AS n_backed_off,
    count(*) FILTER (matched = 0) AS n_unknown,
    coalesce(sum(ln(ratio) + steps * ln(0.4)), 0) AS log_score,
    exp(-avg(ln(ratio) + steps * ln(0.4))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
