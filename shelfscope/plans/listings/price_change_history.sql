-- Periods of constant price per feed product.
-- uses: feed_listings
WITH changes AS (
    SELECT *, price_original IS DISTINCT FROM lag(price_original) OVER in_time AS is_change
    FROM feed_listings
    WINDOW in_time AS (PARTITION BY product_id ORDER BY scraped_at, origin_id)
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER in_time AS period_no
    FROM changes
    WINDOW in_time AS (PARTITION BY product_id ORDER BY scraped_at, origin_id)
)
SELECT
    product_id,
    period_no,
    price_original AS price_inr,
    lag(price_original) OVER periods AS previous_price_inr,
    min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER periods AS valid_to,
    count(*) AS n_sightings
FROM numbered
GROUP BY product_id, period_no, price_original
WINDOW periods AS (PARTITION BY product_id ORDER BY period_no)
