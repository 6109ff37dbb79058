-- Listings per source.
-- uses: listing_dataset_build
SELECT source, count(*) AS n_listings, n_listings / sum(n_listings) OVER () AS share
FROM listing_dataset_build
GROUP BY source
