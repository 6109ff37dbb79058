-- The month of every different `created_at` of the review file and the collected reviews.
-- uses: review_collection
WITH times AS (
    SELECT created_at, regexp_replace(created_at, :outer_space, '', 'g') AS written
    FROM (SELECT created_at FROM raw_reviews UNION SELECT created_at FROM review_collection)
)
SELECT
    created_at,
    strftime(
        CASE WHEN regexp_full_match(written, '\d{10}') THEN epoch_ms(written::BIGINT * 1000)
             WHEN regexp_full_match(written, '\d{13}') THEN epoch_ms(written::BIGINT)
             WHEN written LIKE '0000%' THEN NULL
             WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d')
             WHEN regexp_full_match(
                 written,
                 '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3])(:?[0-5]\d(:?[0-5]\d([.,]\d+)?)?)?'
                 || '(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?'
             ) THEN try_strptime(left(written, 10), '%Y-%m-%d') END,
        '%Y-%m'
    ) AS month
FROM times
