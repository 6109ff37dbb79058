-- Electronics listings of the flat API.
-- uses: catalog_products
SELECT * EXCLUDE (product) REPLACE (
    'FSA-' || product_id AS product_id,
    'electronics' AS category,
    coalesce(
        TRY_CAST((product -> '$.rating.rate')::VARCHAR AS DOUBLE),
        TRY_CAST(regexp_extract(product ->> '$.rating.rate', :plain_decimal, 1) AS DOUBLE)
    ) AS rating,
    TRY_CAST(regexp_replace(product ->> '$.rating.count', '[^0-9]', '', 'g') AS DOUBLE)
        AS reviews_count,
    'Flat catalog' AS seller_name
)
FROM catalog_products
WHERE source = 'flat_api' AND contains(lower(product ->> 'category'), 'electronic')
