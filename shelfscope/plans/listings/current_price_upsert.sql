-- The latest sighting of each feed product.
-- uses: feed_listings
SELECT
    product_id,
    origin_id,
    product_name,
    brand,
    price_kzt,
    old_price_kzt,
    min(scraped_at) OVER product AS first_seen,
    scraped_at AS last_seen,
    count(*) OVER product AS n_sightings
FROM feed_listings
WINDOW product AS (PARTITION BY product_id)
QUALIFY row_number() OVER (product ORDER BY scraped_at DESC, origin_id DESC) = 1
