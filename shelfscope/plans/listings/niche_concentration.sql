-- Listings, brands and the top five's share per category and segment.
-- uses: listing_dataset_build
WITH niches AS (
    SELECT DISTINCT
        category, unnest(['low-priced', 'middle-priced', 'high-priced', 'luxury']) AS price_segment
    FROM listing_dataset_build
),
brands AS (
    SELECT
        category,
        price_segment,
        brand,
        count(*) AS n,
        row_number() OVER (PARTITION BY category, price_segment ORDER BY brand = '', n DESC)
            AS place
    FROM listing_dataset_build
    GROUP BY category, price_segment, brand
)
SELECT
    category,
    price_segment,
    coalesce(sum(n), 0)::BIGINT AS n_listings,
    count(*) FILTER (brand <> '') AS n_brands,
    sum(if(brand <> '' AND place <= 5, n, 0)) / sum(n) AS top5_share
FROM niches LEFT JOIN brands USING (category, price_segment)
GROUP BY category, price_segment
