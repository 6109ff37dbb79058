-- Lowest and highest latest offer per name that several sources sell.
-- uses: feed_listings, category_api_listings, paged_api_listings, flat_api_listings
WITH listings AS (
    SELECT * FROM feed_listings
    UNION ALL SELECT * FROM category_api_listings
    UNION ALL SELECT * FROM paged_api_listings
    UNION ALL SELECT * FROM flat_api_listings
),
offers AS (
    SELECT
        lower(regexp_replace(product_name, :outer_space, '', 'g')) AS name_key,
        source,
        last(price_kzt ORDER BY scraped_at, origin_id, item_no) AS offer
    FROM listings
    WHERE length(product_name) >= 3 AND price_kzt > 0 AND name_key <> ''
    GROUP BY name_key, source
)
SELECT
    name_key,
    count(*)::INT AS n_sources,
    min(offer) AS min_price_kzt,
    max(offer) AS max_price_kzt,
    first(source ORDER BY offer, source) AS cheapest_source,
    first(source ORDER BY offer DESC, source) AS dearest_source,
    max(offer) / min(offer) AS price_ratio
FROM offers
GROUP BY name_key
HAVING count(*) >= 2
