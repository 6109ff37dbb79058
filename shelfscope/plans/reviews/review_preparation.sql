-- Reviews that have a text, with their month and rating-based label.
-- uses: written_months
WITH reviews AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(rating, :plain_decimal, 1) AS DOUBLE) AS rating)
    FROM raw_reviews
    WHERE regexp_replace(text, :outer_space, '', 'g') <> ''
)
SELECT
    reviews.*,
    month,
    CASE WHEN rating <= 2 THEN 'negative'
         WHEN rating = 3 THEN 'neutral'
         WHEN rating IS NOT NULL THEN 'positive' END AS rating_label
FROM reviews LEFT JOIN written_months USING (created_at)
