-- Priced feed lines as canonical listings.
-- uses: feed_value_parsing, brand_extraction, current_snapshot
WITH lines AS (
    SELECT
        *,
        regexp_replace(coalesce(link, ''), :outer_space, '', 'g') AS url,
        regexp_replace(coalesce(main_category, ''), :outer_space, '', 'g') || ' / '
            || regexp_replace(coalesce(sub_category, ''), :outer_space, '', 'g') AS levels,
        (SELECT kzt_per_inr FROM current_snapshot) AS rate
    FROM listing_feed JOIN feed_value_parsing USING (row_id) JOIN brand_extraction USING (row_id)
    WHERE status = 'ok'
)
SELECT
    'feed_csv' AS source,
    row_id AS origin_id,
    0::BIGINT AS item_no,
    'CSV-' || left(sha256(coalesce(nullif(url, ''), name, '')), 16) AS product_id,
    left(coalesce(name, ''), 500) AS product_name,
    brand,
    coalesce(nullif(trim(levels, ' /'), ''), 'electronics') AS category,
    round(price_inr * rate, 2) AS price_kzt,
    round(old_price_inr * rate, 2) AS old_price_kzt,
    'KZT' AS currency,
    price_inr AS price_original,
    'INR' AS currency_original,
    rating,
    reviews_count,
    'Marketplace feed' AS seller_name,
    'new' AS condition,
    url AS product_url,
    scraped_at
FROM lines
