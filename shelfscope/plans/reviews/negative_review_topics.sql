-- Negative reviews per competitor that mention each listed topic.
-- uses: review_sentiment_scoring
WITH topics AS (SELECT topic, list(lower(keyword)) AS stems FROM topic_keywords GROUP BY topic),
checks AS (
    SELECT competitor, topic, list_bool_or([contains(lower(text), stem) FOR stem IN stems]) AS hit
    FROM review_sentiment_scoring, topics
    WHERE sentiment = 'negative' AND competitor IS NOT NULL
)
SELECT
    competitor,
    topic,
    row_number() OVER (PARTITION BY competitor ORDER BY count(*) FILTER (hit) DESC, topic)::INT
        AS place,
    count(*) FILTER (hit) AS n_mentions,
    count(*) AS n_negative,
    n_mentions / n_negative AS share
FROM checks
GROUP BY competitor, topic
