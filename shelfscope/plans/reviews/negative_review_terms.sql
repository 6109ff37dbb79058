-- The ten words per competitor that lean most towards its negative reviews.
-- uses: review_sentiment_scoring
WITH terms AS (
    SELECT
        competitor,
        sentiment,
        unnest(list_distinct(regexp_extract_all(lower(text), '\pL+'))) AS term
    FROM review_sentiment_scoring
    WHERE competitor IS NOT NULL
),
counts AS (
    SELECT
        competitor,
        term,
        count(*) FILTER (sentiment = 'negative') AS n_negative,
        count(*) FILTER (sentiment <> 'negative') AS n_other
    FROM terms
    GROUP BY competitor, term
)
SELECT
    competitor,
    row_number() OVER (PARTITION BY competitor ORDER BY n_other - n_negative, term)::INT AS place,
    term,
    n_negative,
    n_other
FROM counts
WHERE n_negative > n_other
QUALIFY place <= 10
