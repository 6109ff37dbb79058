-- Quartiles, fences and outliers within each category.
-- uses: listing_dataset_build
WITH fences AS (
    SELECT
        category,
        count(*) AS n_listings,
        quantile_cont(price_kzt, 0.25) AS q1,
        quantile_cont(price_kzt, 0.5) AS median_price,
        quantile_cont(price_kzt, 0.75) AS q3,
        greatest(q1 - 1.5 * (q3 - q1), 0) AS low_fence,
        q3 + 1.5 * (q3 - q1) AS high_fence
    FROM listing_dataset_build
    GROUP BY category
)
SELECT
    fences.*,
    count(*) FILTER (price_kzt < low_fence - 0.001 OR price_kzt > high_fence + 0.001) AS n_outliers,
    count(*) FILTER (price_outlier_iqr) AS n_global_outliers
FROM fences JOIN listing_dataset_build USING (category)
GROUP BY ALL
