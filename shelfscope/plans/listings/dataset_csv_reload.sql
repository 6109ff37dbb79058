-- The dataset as it loads from CSV, where an empty cell is null or takes its default.
-- uses: listing_dataset_build
SELECT * REPLACE (
    coalesce(nullif(category, ''), 'unknown') AS category, nullif(product_url, '') AS product_url
)
FROM listing_dataset_build
