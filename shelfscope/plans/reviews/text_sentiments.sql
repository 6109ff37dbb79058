-- The supplied model's verdict on every different text of the review file and collected reviews.
-- uses: review_collection
WITH texts AS (SELECT text FROM raw_reviews UNION SELECT text FROM review_collection),
tokens AS (SELECT text, unnest(regexp_extract_all(lower(text), '\pL+')[:512]) AS token FROM texts),
scores AS (
    SELECT
        text,
        coalesce(sum(w_negative), 0) AS negative,
        coalesce(sum(w_neutral), 0) AS neutral,
        coalesce(sum(w_positive), 0) AS positive,
        greatest(negative, neutral, positive) AS best,
        [exp((score - best) / 1000) FOR score IN [negative, neutral, positive]] AS odds
    FROM texts LEFT JOIN (tokens JOIN sentiment_weights USING (token)) USING (text)
    GROUP BY text
)
SELECT
    text,
    CASE best WHEN negative THEN 'negative' WHEN neutral THEN 'neutral' ELSE 'positive' END
        AS sentiment,
    odds[1] / list_sum(odds) AS p_negative,
    odds[2] / list_sum(odds) AS p_neutral,
    odds[3] / list_sum(odds) AS p_positive
FROM scores
