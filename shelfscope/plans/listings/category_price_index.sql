-- Each category's like-for-like price level by month.
-- uses: feed_listings
WITH monthly AS (
    SELECT product_id, date_trunc('month', scraped_at) AS start, category, price_original AS price
    FROM feed_listings
    QUALIFY row_number() OVER (
        PARTITION BY product_id, start ORDER BY scraped_at DESC, origin_id DESC
    ) = 1
),
months AS (
    SELECT
        new.category,
        strftime(new.start, '%Y-%m') AS month,
        count(*) AS n_products,
        count(old.price) AS n_matched,
        count(*) FILTER (new.price < old.price) AS n_cut,
        count(*) FILTER (new.price > old.price) AS n_raised,
        geomean(new.price / old.price) AS price_ratio
    FROM monthly AS new
    LEFT JOIN monthly AS old
        ON old.product_id = new.product_id
        AND old.start + INTERVAL 1 MONTH = new.start
        AND old.price <= 10 * new.price
        AND new.price <= 10 * old.price
    GROUP BY new.category, new.start
)
SELECT
    *,
    100 * coalesce(product(price_ratio) OVER (PARTITION BY category ORDER BY month), 1)
        AS price_index
FROM months
