-- Every rule that matches each different feed name.
-- uses: brand_patterns
WITH names AS (
    SELECT DISTINCT name, regexp_replace(lower(name), '[^\pL\pN_ -]', '#', 'g') AS plain
    FROM listing_feed
)
SELECT DISTINCT name, rule_no, brand
FROM names
JOIN brand_patterns ON CASE WHEN contains(plain, fragment) THEN regexp_matches(plain, pattern) END
