-- Prepared reviews with the supplied model's verdict.
-- uses: review_preparation, text_sentiments
SELECT *, 'Word weights (3-class)' AS model_name, 'sentiment_weights' AS model_id
FROM review_preparation JOIN text_sentiments USING (text)
