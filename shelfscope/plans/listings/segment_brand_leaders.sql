-- The five most listed brands of each segment.
-- uses: listing_dataset_build
SELECT
    price_segment,
    row_number() OVER (segment ORDER BY brand = '', count(*) DESC, brand)::INT AS place,
    brand,
    count(*) AS n_listings,
    count(*) / sum(count(*)) OVER segment AS segment_share,
    avg(price_kzt) AS mean_price_kzt,
    avg(rating) AS mean_rating
FROM listing_dataset_build
GROUP BY price_segment, brand
WINDOW segment AS (PARTITION BY price_segment)
QUALIFY place <= 5 AND brand <> ''
