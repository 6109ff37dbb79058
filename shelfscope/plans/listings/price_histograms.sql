-- Sixty equal bins over all prices and over those up to a million tenge.
-- uses: listing_dataset_build
WITH prices AS (
    SELECT 'all' AS scope, price_kzt FROM listing_dataset_build
    UNION ALL SELECT 'up_to_1m', price_kzt FROM listing_dataset_build WHERE price_kzt <= 1000000
),
ranges AS (
    SELECT
        scope,
        if(min(price_kzt) = max(price_kzt), 0.5, 0) AS padding,
        min(price_kzt) - padding AS lo,
        max(price_kzt) + padding AS hi
    FROM prices
    GROUP BY scope
),
bins AS (
    SELECT
        scope,
        bin_no::INT AS bin_no,
        lo + bin_no * (hi - lo) / 60 AS bin_low,
        lo + (bin_no + 1) * (hi - lo) / 60 AS bin_high
    FROM (SELECT *, unnest(range(60)) AS bin_no FROM ranges)
)
SELECT
    bins.*,
    count(*) FILTER (price_kzt >= bin_low AND (price_kzt < bin_high OR bin_no = 59)) AS n_listings
FROM bins JOIN prices USING (scope)
GROUP BY ALL
