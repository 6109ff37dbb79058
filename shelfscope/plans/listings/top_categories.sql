-- The twelve largest categories.
-- uses: listing_dataset_build
SELECT
    category,
    row_number() OVER (ORDER BY count(*) DESC, category)::INT AS place,
    count(*) AS n_listings,
    count(*) / sum(count(*)) OVER () AS share
FROM listing_dataset_build
GROUP BY category
QUALIFY place <= 12
