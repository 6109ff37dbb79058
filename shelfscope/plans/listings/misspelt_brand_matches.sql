-- The brands that words of unbranded listings come close to, by comparing all of them.
-- uses: listing_dataset_build
WITH mentions AS (
    SELECT
        source,
        origin_id,
        item_no,
        unnest(regexp_extract_all(
            lower(replace(product_name, 'İ', 'i' || chr(775))), '[\pL\p{Nd}_]+'
        )) AS word
    FROM listing_dataset_build
    WHERE brand = ''
),
spellings AS (
    SELECT DISTINCT brand, regexp_replace(lower(brand), '[^\pL\p{Nd}]', '', 'g') AS spelling
    FROM brand_rules
),
pairs AS (
    SELECT
        word,
        brand,
        spelling,
        string_split(word || spelling, '') AS letters,
        -- DuckDB counts edits of bytes, so each character is first replaced by an ASCII one.
        array_to_string(
            list_transform(letters, lambda c: chr(list_position(letters, c)::INT)), ''
        ) AS plain,
        levenshtein(left(plain, length(word)), substr(plain, length(word) + 1))::INT AS distance
    FROM (SELECT DISTINCT word FROM mentions)
    JOIN spellings ON abs(length(word) - length(spelling)) <= 2
),
nearest AS (
    SELECT source, origin_id, item_no, brand, word AS matched_word, distance
    FROM mentions JOIN pairs USING (word)
    WHERE distance <= (length(spelling) >= 5)::INT + (length(spelling) >= 7)::INT
    QUALIFY row_number() OVER (
        PARTITION BY source, origin_id, item_no, brand ORDER BY distance, word
    ) = 1
),
ranked AS (
    SELECT *, distance = min(distance) OVER (PARTITION BY source, origin_id, item_no) AS best
    FROM nearest
)
SELECT *, count(*) FILTER (best) OVER (PARTITION BY source, origin_id, item_no) > 1 AS ambiguous
FROM ranked
