-- The lowest matching rule of each feed line.
-- uses: feed_brand_matches
SELECT row_id, coalesce(arg_min(brand, rule_no), '') AS brand, min(rule_no) AS rule_no
FROM listing_feed LEFT JOIN feed_brand_matches USING (name)
GROUP BY row_id
