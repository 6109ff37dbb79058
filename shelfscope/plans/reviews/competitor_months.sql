-- Volume, shares and mean rating per competitor and month.
-- uses: review_sentiment_scoring
SELECT
    competitor,
    month,
    12 * left(month, 4)::INT + right(month, 2)::INT AS month_no,
    count(*) AS n_reviews,
    count(*) FILTER (sentiment = 'negative') / count(*) AS share_negative,
    count(*) FILTER (sentiment = 'positive') / count(*) AS share_positive,
    avg(rating) AS mean_rating
FROM review_sentiment_scoring
WHERE competitor IS NOT NULL AND month IS NOT NULL
GROUP BY competitor, month
