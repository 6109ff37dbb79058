-- Frequency and depth of discounts per brand and segment.
-- uses: listing_dataset_build
WITH depths AS (
    SELECT
        coalesce(nullif(brand, ''), 'Unknown') AS brand,
        price_segment,
        CASE WHEN old_price_kzt > price_kzt THEN 1 - price_kzt / old_price_kzt END AS depth
    FROM listing_dataset_build
)
SELECT
    brand,
    price_segment,
    count(*) AS n_listings,
    count(depth) AS n_discounted,
    avg(depth) AS mean_depth,
    median(depth) AS median_depth
FROM depths
GROUP BY brand, price_segment
