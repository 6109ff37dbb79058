-- Electronics listings of the paged API.
-- uses: catalog_products
WITH listings AS (
    SELECT * EXCLUDE (product) REPLACE (
        'ESC-' || product_id AS product_id,
        '' AS brand,
        coalesce(nullif(product ->> '$.category.name', ''), product ->> '$.category.slug')
            AS category,
        'Paged catalog' AS seller_name
    )
    FROM catalog_products
    WHERE source = 'paged_api'
)
SELECT * FROM listings WHERE lower(category) = 'electronics'
