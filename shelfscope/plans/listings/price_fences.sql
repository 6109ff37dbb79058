-- Quartiles, fences and the share of outliers.
-- uses: listing_dataset_build
SELECT
    *,
    (SELECT count(*) FROM listing_dataset_build WHERE NOT price_outlier_iqr) AS n_normal,
    (SELECT count(*) FROM listing_dataset_build WHERE price_outlier_iqr) AS n_outliers,
    (SELECT avg(price_outlier_iqr::INT) FROM listing_dataset_build) AS outlier_share
FROM dataset_fences
