-- The twelve most listed brands, less the unknown bucket.
-- uses: listing_dataset_build
WITH largest AS (
    SELECT coalesce(nullif(brand, ''), 'Unknown') AS brand, count(*) AS n_listings
    FROM listing_dataset_build
    GROUP BY 1
    ORDER BY n_listings DESC, 1
    LIMIT 12
)
SELECT brand, row_number() OVER (ORDER BY n_listings DESC, brand)::INT AS place, n_listings
FROM largest
WHERE brand <> 'Unknown'
