-- Quartiles and fences of the prices that remain after duplicates are removed.
-- uses: valid_listings
SELECT
    quantile_cont(price_kzt, 0.25) AS q1,
    quantile_cont(price_kzt, 0.75) AS q3,
    CASE WHEN q1 IS NOT NULL THEN greatest(q1 - 1.5 * (q3 - q1), 0) END AS low_fence,
    q3 + 1.5 * (q3 - q1) AS high_fence
FROM valid_listings
WHERE listing_no = kept_no
