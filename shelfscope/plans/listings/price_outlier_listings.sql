-- Flagged listings, with the fence that each crossed.
-- uses: listing_dataset_build
WITH outliers AS (
    SELECT
        * EXCLUDE (price_outlier_iqr, price_segment),
        if(price_kzt < (SELECT low_fence FROM dataset_fences), 'low', 'high') AS side
    FROM listing_dataset_build
    WHERE price_outlier_iqr
)
SELECT *, (SELECT if(side = 'low', low_fence, high_fence) FROM dataset_fences) AS fence_kzt
FROM outliers
