-- Rated reviews by rating-based label and sentiment.
-- uses: review_sentiment_scoring
SELECT
    rating_label,
    place,
    count(*) FILTER (sentiment = 'negative') AS pred_negative,
    count(*) FILTER (sentiment = 'neutral') AS pred_neutral,
    count(*) FILTER (sentiment = 'positive') AS pred_positive
FROM (VALUES ('negative', 1), ('neutral', 2), ('positive', 3)) AS classes (rating_label, place)
LEFT JOIN review_sentiment_scoring USING (rating_label)
WHERE (SELECT count(rating_label) FROM review_sentiment_scoring) > 0
GROUP BY rating_label, place
