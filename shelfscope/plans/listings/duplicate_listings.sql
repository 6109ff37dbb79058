-- Removed duplicates, with the listing kept in their place.
-- uses: valid_listings
SELECT
    removed.* EXCLUDE (listing_no, kept_no, url_key, name_key),
    CASE WHEN removed.url_key IS NULL THEN 'name' ELSE 'url' END AS matched_on,
    kept.source AS kept_source,
    kept.origin_id AS kept_origin_id,
    kept.item_no AS kept_item_no
FROM valid_listings AS removed
JOIN valid_listings AS kept ON kept.listing_no = removed.kept_no
WHERE removed.listing_no <> removed.kept_no
