-- The twelve brands with the highest mean price.
-- uses: listing_dataset_build
SELECT
    brand,
    row_number() OVER (ORDER BY avg(price_kzt::DECIMAL(38, 2)) DESC, brand)::INT AS place,
    avg(price_kzt) AS mean_price_kzt,
    count(*) AS n_listings
FROM listing_dataset_build
WHERE brand <> ''
GROUP BY brand
HAVING count(*) >= 3
QUALIFY place <= 12
