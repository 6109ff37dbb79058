-- The dataset's cheapest segment.
-- uses: listing_dataset_build
SELECT * FROM listing_dataset_build WHERE price_segment = 'low-priced'
