-- Listings, reviews and search interest per brand of the rule list.
-- uses: listing_dataset_build, review_sentiment_scoring, interest_series
WITH names AS (
    SELECT name, regexp_replace(lower(name), '[^\pL\pN_ -]', '#', 'g') AS plain
    FROM (SELECT competitor AS name FROM raw_reviews UNION SELECT term FROM trend_requests)
),
named_brands AS (
    SELECT name, arg_min(brand, rule_no) AS brand
    FROM names
    JOIN brand_patterns
        ON CASE WHEN contains(plain, fragment) THEN regexp_matches(plain, pattern) END
    GROUP BY name
),
prices AS (
    SELECT brand, count(*) AS n, median(price_kzt) AS median_price_kzt
    FROM listing_dataset_build
    GROUP BY brand
),
reviews AS (
    SELECT
        brand,
        count(*) AS n,
        avg((sentiment = 'negative')::INT) AS share_negative,
        avg(rating) AS mean_rating
    FROM review_sentiment_scoring JOIN named_brands ON name = competitor
    GROUP BY brand
),
last_values AS (
    SELECT series_id, arg_max(interest, period_date) AS interest
    FROM interest_series
    WHERE interest IS NOT NULL
    GROUP BY series_id
),
searches AS (
    SELECT brand, count(*) AS n, avg(interest) AS latest_interest
    FROM last_values JOIN trend_requests USING (series_id) JOIN named_brands ON name = term
    GROUP BY brand
)
SELECT
    brand,
    coalesce(prices.n, 0) AS n_listings,
    median_price_kzt,
    coalesce(reviews.n, 0) AS n_reviews,
    share_negative,
    mean_rating,
    coalesce(searches.n, 0) AS n_series,
    latest_interest
FROM (SELECT DISTINCT brand FROM brand_rules)
LEFT JOIN prices USING (brand)
LEFT JOIN reviews USING (brand)
LEFT JOIN searches USING (brand)
