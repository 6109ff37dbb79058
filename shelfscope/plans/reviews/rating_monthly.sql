-- Mean rating per month.
-- uses: review_preparation
SELECT month, count(*) AS n_rated, avg(rating) AS mean_rating
FROM review_preparation
WHERE month IS NOT NULL AND rating IS NOT NULL
GROUP BY month
