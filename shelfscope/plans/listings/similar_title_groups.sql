-- The dataset's listings, grouped by chains of titles that share 85% of their words.
-- uses: valid_listings
WITH RECURSIVE titles AS (
    SELECT
        listing_no,
        source,
        origin_id,
        item_no,
        lower(replace(brand, 'İ', 'i' || chr(775))) AS block,
        list_distinct(regexp_extract_all(
            lower(replace(product_name, 'İ', 'i' || chr(775))), '[\pL\p{Nd}]+'
        )) AS words
    FROM valid_listings
    WHERE listing_no = kept_no
),
uses AS (SELECT listing_no, block, len(words) AS n_words, unnest(words) AS word FROM titles),
links AS (
    SELECT one.listing_no AS a, other.listing_no AS b
    FROM uses AS one JOIN uses AS other USING (block, word)
    GROUP BY a, b, one.n_words, other.n_words
    HAVING 100 * count(*) >= 85 * (one.n_words + other.n_words - count(*))
),
reached (listing_no, start_no) AS (
    SELECT listing_no, listing_no FROM titles
    UNION
    SELECT b, start_no FROM reached JOIN links ON a = listing_no WHERE start_no < b
),
grouped AS (SELECT listing_no, min(start_no) AS first_no FROM reached GROUP BY listing_no)
SELECT
    member.source,
    member.origin_id,
    member.item_no,
    head.source AS group_source,
    head.origin_id AS group_origin_id,
    head.item_no AS group_item_no,
    count(*) OVER (PARTITION BY first_no) AS group_size
FROM grouped
JOIN titles AS member USING (listing_no)
JOIN titles AS head ON head.listing_no = first_no
