-- The valid listings of the three sources, numbered overall and within their duplicate key.
-- uses: feed_listings, category_api_listings, flat_api_listings
WITH combined AS (
    SELECT *, 0 AS source_rank FROM feed_listings
    UNION ALL SELECT *, 1 FROM category_api_listings
    UNION ALL SELECT *, 2 FROM flat_api_listings
),
keyed AS (
    SELECT
        * EXCLUDE (source_rank),
        row_number() OVER (ORDER BY source_rank, origin_id, item_no) AS listing_no,
        nullif(lower(regexp_replace(product_url, :outer_space, '', 'g')), '') AS url_key,
        [
            lower(regexp_replace(product_name, :outer_space, '', 'g')),
            lower(regexp_replace(brand, :outer_space, '', 'g')),
            price_kzt::VARCHAR
        ] AS name_key
    FROM combined
    WHERE length(product_name) >= 3 AND price_kzt > 0
)
SELECT
    *,
    min(listing_no) OVER (PARTITION BY CASE WHEN url_key IS NULL THEN name_key ELSE [url_key] END)
        AS kept_no
FROM keyed
