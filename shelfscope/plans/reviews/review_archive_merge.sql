-- Each collected review once, as last seen.
-- uses: review_collection, text_sentiments
SELECT
    response_id,
    item_no,
    source,
    competitor,
    text,
    created_at,
    rating,
    url,
    min(collected_at) OVER review AS first_collected,
    collected_at AS last_collected,
    count(*) OVER review AS n_sightings,
    sentiment
FROM review_collection JOIN text_sentiments USING (text)
WINDOW review AS (PARTITION BY source, competitor, text, created_at)
QUALIFY row_number() OVER (review ORDER BY collected_at DESC, response_id DESC, item_no DESC) = 1
