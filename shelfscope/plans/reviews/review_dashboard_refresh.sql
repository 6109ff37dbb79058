-- Collected reviews per source, competitor and month.
-- uses: review_collection, text_sentiments, written_months
SELECT
    source,
    competitor,
    coalesce(month, 'unknown') AS month,
    count(*) AS n_reviews,
    count(*) FILTER (sentiment = 'negative') AS n_negative,
    count(*) FILTER (sentiment = 'neutral') AS n_neutral,
    count(*) FILTER (sentiment = 'positive') AS n_positive,
    count(rating) AS n_rated,
    avg(rating) AS mean_rating
FROM review_collection JOIN text_sentiments USING (text) LEFT JOIN written_months USING (created_at)
GROUP BY ALL
