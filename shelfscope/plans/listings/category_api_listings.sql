-- Listings of the per-category API.
-- uses: catalog_products
SELECT * EXCLUDE (product) REPLACE (
    'DJS-' || product_id AS product_id,
    coalesce(nullif(regexp_replace(product ->> 'brand', :outer_space, '', 'g'), ''), brand)
        AS brand,
    coalesce(
        TRY_CAST((product -> 'rating')::VARCHAR AS DOUBLE),
        TRY_CAST(regexp_extract(product ->> 'rating', :plain_decimal, 1) AS DOUBLE)
    ) AS rating,
    CASE json_type(product -> 'reviews')
        WHEN 'ARRAY' THEN json_array_length(product -> 'reviews')::DOUBLE
        WHEN 'OBJECT' THEN NULL
        ELSE TRY_CAST(regexp_replace(product ->> 'reviews', '[^0-9]', '', 'g') AS DOUBLE)
    END AS reviews_count,
    'Category catalog' AS seller_name
)
FROM catalog_products
WHERE source = 'category_api'
