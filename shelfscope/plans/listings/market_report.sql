-- Key figures, then listings per segment, top brand, top category and source.
-- uses: listing_dataset_build, segment_mix
WITH listings AS (
    SELECT * REPLACE (
        coalesce(nullif(brand, ''), 'Unknown') AS brand,
        coalesce(nullif(category, ''), 'unknown') AS category
    )
    FROM listing_dataset_build
),
summary AS (
    SELECT [
        count(*), count(DISTINCT brand), count(DISTINCT category),
        count(*) FILTER (price_outlier_iqr), min(price_kzt), max(price_kzt), median(price_kzt)
    ] AS figures
    FROM listings
),
counted AS (
    SELECT
        section,
        label,
        row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, label) AS place,
        count(*) AS n
    FROM listings UNPIVOT (label FOR section IN (brand, category, source))
    GROUP BY section, label
    QUALIFY section = 'source' OR place <= if(section = 'brand', 15, 12)
    UNION ALL
    SELECT 'segment', price_segment, place, n_listings FROM segment_mix
)
SELECT
    'summary' AS section,
    unnest([
        'listings', 'brands', 'categories', 'outliers', 'min_price', 'max_price', 'median_price'
    ]) AS label,
    generate_subscripts(figures, 1)::INT AS place,
    unnest(figures) AS value,
    NULL::DOUBLE AS share_pct
FROM summary
UNION ALL
SELECT section, label, place::INT, n, 100 * n / (SELECT nullif(count(*), 0) FROM listings)
FROM counted
