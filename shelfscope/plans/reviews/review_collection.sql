-- The reviews of all three services.
-- uses: directory_reviews, maps_reviews, social_reviews
SELECT * FROM directory_reviews
UNION ALL SELECT * FROM maps_reviews
UNION ALL SELECT * FROM social_reviews
