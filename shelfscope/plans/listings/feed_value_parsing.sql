-- The numbers in each feed line, and whether it has a price.
SELECT
    row_id,
    TRY_CAST(regexp_replace(discount_price, '[^0-9.]', '', 'g') AS DOUBLE) AS discount_inr,
    TRY_CAST(regexp_replace(actual_price, '[^0-9.]', '', 'g') AS DOUBLE) AS actual_inr,
    coalesce(discount_inr, actual_inr) AS price_inr,
    CASE WHEN discount_inr IS NOT NULL THEN actual_inr END AS old_price_inr,
    TRY_CAST(regexp_extract(review_rating, :plain_decimal, 1) AS DOUBLE) AS rating,
    TRY_CAST(regexp_replace(no_of_ratings, '[^0-9]', '', 'g') AS DOUBLE) AS reviews_count,
    CASE WHEN price_inr IS NULL THEN 'no_price' WHEN price_inr = 0 THEN 'zero_price' ELSE 'ok' END
        AS status
FROM listing_feed
