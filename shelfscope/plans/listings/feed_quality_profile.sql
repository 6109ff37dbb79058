-- Missing, unreadable, zero and different values per text column of the feed.
-- uses: feed_value_parsing
WITH cells AS (
    SELECT
        *,
        regexp_replace(coalesce(value, ''), :outer_space, '', 'g') = '' AS is_missing,
        CASE column_name
            WHEN 'discount_price' THEN discount_inr
            WHEN 'actual_price' THEN actual_inr
            WHEN 'review_rating' THEN rating
            WHEN 'no_of_ratings' THEN reviews_count
            ELSE 1 END AS number
    FROM (SELECT * FROM listing_feed JOIN feed_value_parsing USING (row_id))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        name, main_category, sub_category, link,
        discount_price, actual_price, review_rating, no_of_ratings
    ))
)
SELECT
    column_name,
    count(row_id) AS n_rows,
    count(*) FILTER (is_missing) AS n_missing,
    n_missing / nullif(n_rows, 0) AS missing_share,
    count(*) FILTER (NOT is_missing AND number IS NULL) AS n_unreadable,
    count(*) FILTER (column_name LIKE '%price' AND number = 0) AS n_zero,
    count(DISTINCT value) FILTER (NOT is_missing) AS n_distinct
FROM unnest([
    'name', 'main_category', 'sub_category', 'link',
    'discount_price', 'actual_price', 'review_rating', 'no_of_ratings'
]) AS profiled (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
