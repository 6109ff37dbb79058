-- Matches and wins of each brand rule over the feed.
-- uses: feed_brand_matches, brand_extraction
SELECT
    rule_no,
    brand,
    (SELECT count(*) FROM listing_feed JOIN feed_brand_matches AS m USING (name)
     WHERE m.rule_no = r.rule_no) AS n_matches,
    (SELECT count(*) FROM brand_extraction AS e WHERE e.rule_no = r.rule_no) AS n_wins,
    (SELECT count(*) FROM listing_feed JOIN feed_brand_matches AS m USING (name)
     JOIN brand_extraction AS e USING (row_id)
     WHERE m.rule_no = r.rule_no AND e.rule_no < r.rule_no) AS n_shadowed,
    (SELECT avg((e.rule_no IS NOT DISTINCT FROM r.rule_no)::INT) FROM brand_extraction AS e)
        AS win_share
FROM brand_rules AS r
