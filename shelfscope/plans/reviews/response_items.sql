-- The elements that have a text, from each usable review response taken once.
WITH answers AS (
    SELECT DISTINCT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body)
    FROM review_responses
    WHERE http_status = 200
),
arrays AS (
    SELECT
        *,
        CASE WHEN source = 'maps' THEN json_extract(body, '$.result.reviews[*]')
             WHEN source = 'social' THEN json_extract(body, '$.data[*]')
             WHEN json_array_length(body, '$.result.items') > 0
                 THEN json_extract(body, '$.result.items[*]')
             ELSE json_extract(body, '$.items[*]') END AS items
    FROM answers
),
elements AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_no FROM arrays
)
SELECT
    response_id,
    item_no,
    source,
    competitor,
    coalesce(
        TRY_CAST((item -> 'rating')::VARCHAR AS DOUBLE),
        TRY_CAST(regexp_extract(item ->> 'rating', :plain_decimal, 1) AS DOUBLE)
    ) AS rating,
    regexp_replace(item ->> 'text', :outer_space, '', 'g') AS text,
    item ->> 'created_at' AS created_at,
    if(source = 'maps', body ->> '$.result.url', item ->> 'url') AS url,
    collected_at,
    item
FROM elements
WHERE text <> ''
