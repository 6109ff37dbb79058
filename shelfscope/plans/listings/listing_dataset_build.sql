-- The clean price dataset.
-- uses: valid_listings, dataset_fences
SELECT
    * EXCLUDE (listing_no, kept_no, url_key, name_key),
    price_kzt < (SELECT low_fence - 0.001 FROM dataset_fences)
        OR price_kzt > (SELECT high_fence + 0.001 FROM dataset_fences) AS price_outlier_iqr,
    CASE WHEN price_kzt < 80000 THEN 'low-priced'
         WHEN price_kzt < 250000 THEN 'middle-priced'
         WHEN price_kzt < 600000 THEN 'high-priced'
         ELSE 'luxury' END AS price_segment
FROM valid_listings
WHERE listing_no = kept_no
