-- Every brand's rank, share and main category.
-- uses: listing_dataset_build
WITH pairs AS (
    SELECT brand, category, count(*) AS n FROM listing_dataset_build WHERE brand <> '' GROUP BY ALL
)
SELECT
    brand,
    rank() OVER (ORDER BY sum(n) DESC) AS place,
    sum(n)::BIGINT AS n_listings,
    sum(n) / (SELECT count(*) FROM listing_dataset_build) AS share,
    count(*) AS n_categories,
    first(category ORDER BY n DESC, category) AS main_category,
    max(n) / sum(n) AS main_category_share
FROM pairs
GROUP BY brand
