-- Social posts as reviews.
-- uses: response_items
SELECT * EXCLUDE (item) REPLACE (NULL::DOUBLE AS rating, NULL::VARCHAR AS url)
FROM response_items
WHERE source = 'social'
