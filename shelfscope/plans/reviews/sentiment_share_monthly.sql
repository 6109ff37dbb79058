-- Sentiment counts and shares per month.
-- uses: review_sentiment_scoring
SELECT
    month,
    count(*) AS n_reviews,
    count(*) FILTER (sentiment = 'negative') AS n_negative,
    count(*) FILTER (sentiment = 'neutral') AS n_neutral,
    count(*) FILTER (sentiment = 'positive') AS n_positive,
    n_negative / n_reviews AS share_negative,
    n_neutral / n_reviews AS share_neutral,
    n_positive / n_reviews AS share_positive
FROM review_sentiment_scoring
WHERE month IS NOT NULL
GROUP BY month
