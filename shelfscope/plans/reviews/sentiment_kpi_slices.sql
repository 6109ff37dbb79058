-- Dashboard figures for every combination of filters.
-- uses: review_sentiment_scoring
WITH reviews AS (
    SELECT
        coalesce(competitor, 'unknown') AS c,
        coalesce(source, 'unknown') AS s,
        coalesce(month, 'unknown') AS m,
        sentiment,
        rating
    FROM review_sentiment_scoring
)
SELECT
    grouping(c) = 0 AS by_competitor,
    grouping(s) = 0 AS by_source,
    grouping(m) = 0 AS by_month,
    coalesce(c, 'all') AS competitor,
    coalesce(s, 'all') AS source,
    coalesce(m, 'all') AS month,
    count(*) AS n_reviews,
    avg((sentiment = 'negative')::INT) AS share_negative,
    avg((sentiment = 'neutral')::INT) AS share_neutral,
    avg((sentiment = 'positive')::INT) AS share_positive,
    avg(rating) AS mean_rating
FROM reviews
GROUP BY CUBE (c, s, m)
HAVING count(*) > 0
