-- Volume, sentiment mix and mean rating per competitor.
-- uses: review_sentiment_scoring
SELECT
    competitor,
    count(*) AS n_reviews,
    count(*) FILTER (sentiment = 'negative') AS n_negative,
    count(*) FILTER (sentiment = 'neutral') AS n_neutral,
    count(*) FILTER (sentiment = 'positive') AS n_positive,
    n_negative / n_reviews AS share_negative,
    n_neutral / n_reviews AS share_neutral,
    n_positive / n_reviews AS share_positive,
    count(rating) AS n_rated,
    avg(rating) AS mean_rating
FROM review_sentiment_scoring
WHERE competitor IS NOT NULL
GROUP BY competitor
