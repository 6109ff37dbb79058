-- Rates and stage counts of the dataset build.
-- uses: listing_dataset_build
WITH counts AS (
    SELECT
        kzt_per_usd,
        inr_per_usd,
        (SELECT count(*) FROM listing_feed) AS feed_rows,
        (SELECT count(*) FROM feed_listings) AS feed_priced,
        (SELECT count(*) FROM category_api_listings) AS category_api_rows,
        (SELECT count(*) FROM flat_api_listings) AS flat_api_rows
    FROM current_snapshot
)
SELECT
    *,
    feed_priced + category_api_rows + flat_api_rows AS combined_rows,
    combined_rows - (SELECT count(*) FROM valid_listings) AS invalid_rows,
    (SELECT count(*) FROM valid_listings WHERE listing_no <> kept_no) AS duplicate_rows,
    (SELECT count(*) FROM listing_dataset_build) AS clean_rows,
    (SELECT count(*) FROM listing_dataset_build WHERE price_outlier_iqr) AS outlier_rows,
    combined_rows >= 2500 AS enough_rows
FROM counts
