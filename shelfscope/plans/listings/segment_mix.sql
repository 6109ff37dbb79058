-- Listings per price segment.
-- uses: listing_dataset_build
SELECT
    price_segment,
    place,
    count(source) AS n_listings,
    round(100 * n_listings / nullif(sum(n_listings) OVER (), 0), 1) AS share_pct
FROM (VALUES ('low-priced', 1), ('middle-priced', 2), ('high-priced', 3), ('luxury', 4))
    AS segments (price_segment, place)
LEFT JOIN listing_dataset_build USING (price_segment)
GROUP BY price_segment, place
