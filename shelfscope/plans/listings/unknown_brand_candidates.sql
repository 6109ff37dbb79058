-- The words that unbranded listings start with, and what a rule for each would gain.
-- uses: listing_dataset_build
WITH unbranded AS (
    SELECT
        category,
        regexp_extract_all(lower(replace(product_name, 'İ', 'i' || chr(775))), '[\pL\p{Nd}_]+')
            AS words
    FROM listing_dataset_build
    WHERE brand = ''
)
SELECT
    candidate,
    count(*) FILTER (candidate = first_word) AS n_leading,
    count(DISTINCT category) FILTER (candidate = first_word) AS n_categories,
    count(*) AS n_containing,
    n_leading / n_containing AS lead_share,
    n_containing / (SELECT count(*) FROM listing_dataset_build) AS coverage_gain
FROM (
    SELECT category, words[1] AS first_word, unnest(list_distinct(words)) AS candidate
    FROM unbranded
)
WHERE regexp_matches(candidate, '\pL')
GROUP BY candidate
HAVING n_leading > 0
