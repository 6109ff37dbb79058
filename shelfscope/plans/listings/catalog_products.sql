-- The positively priced products of all usable catalog responses, with the brand in their title.
-- uses: brand_patterns, current_snapshot
WITH arrays AS (
    SELECT
        *,
        CASE WHEN NOT json_valid(body) THEN []
             WHEN api = 'category_api' THEN json_extract(body, '$.products[*]')
             ELSE json_extract(body, '$[*]') END AS products
    FROM catalog_responses
    WHERE http_status = 200
),
products AS (
    SELECT
        * EXCLUDE (body, products),
        unnest(products) AS product,
        generate_subscripts(products, 1) - 1 AS item_no
    FROM arrays
),
parsed AS (
    SELECT
        *,
        coalesce(product ->> 'id', '') AS id,
        coalesce(product ->> 'title', '') AS title,
        regexp_replace(lower(title), '[^\pL\pN_ -]', '#', 'g') AS plain,
        coalesce(
            TRY_CAST((product -> 'price')::VARCHAR AS DOUBLE),
            TRY_CAST(regexp_extract(product ->> 'price', :plain_decimal, 1) AS DOUBLE)
        ) AS price
    FROM products
),
title_brands AS (
    SELECT plain, arg_min(brand, rule_no) AS brand
    FROM (SELECT DISTINCT plain FROM parsed)
    JOIN brand_patterns
        ON CASE WHEN contains(plain, fragment) THEN regexp_matches(plain, pattern) END
    GROUP BY plain
)
SELECT
    api AS source,
    response_id AS origin_id,
    item_no,
    id AS product_id,
    left(title, 500) AS product_name,
    coalesce(brand, '') AS brand,
    coalesce(request_category, 'electronics') AS category,
    round(price * (SELECT kzt_per_usd FROM current_snapshot), 2) AS price_kzt,
    NULL::DOUBLE AS old_price_kzt,
    'KZT' AS currency,
    price AS price_original,
    'USD' AS currency_original,
    NULL::DOUBLE AS rating,
    NULL::DOUBLE AS reviews_count,
    '' AS seller_name,
    'new' AS condition,
    endpoint || '/' || id AS product_url,
    fetched_at AS scraped_at,
    product
FROM parsed LEFT JOIN title_brands USING (plain)
WHERE price > 0
