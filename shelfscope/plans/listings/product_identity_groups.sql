-- Listings grouped by chains of shared URLs and shared name keys.
-- uses: valid_listings
WITH RECURSIVE links AS (
    SELECT listing_no AS a, min(listing_no) OVER (PARTITION BY url_key) AS b
    FROM valid_listings WHERE url_key IS NOT NULL
    UNION
    SELECT listing_no, min(listing_no) OVER (PARTITION BY name_key)
    FROM valid_listings WHERE name_key[1] <> ''
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached (listing_no, start_no) AS (
    SELECT listing_no, listing_no FROM valid_listings
    WHERE listing_no NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, start_no FROM reached JOIN both_ways ON a = listing_no WHERE start_no < b
),
grouped AS (SELECT listing_no, min(start_no) AS first_no FROM reached GROUP BY listing_no)
SELECT
    member.source,
    member.origin_id,
    member.item_no,
    head.source AS group_source,
    head.origin_id AS group_origin_id,
    head.item_no AS group_item_no,
    count(*) OVER (PARTITION BY first_no) AS group_size
FROM grouped
JOIN valid_listings AS member USING (listing_no)
JOIN valid_listings AS head ON head.listing_no = first_no
