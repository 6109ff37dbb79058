-- One row per alternative of a brand rule. DuckDB's \b knows only ASCII, so `pattern` is for
-- lower-cased text in which `#` has replaced all but word characters, spaces and hyphens.
-- `fragment` is part of every match, and only saves time.
SELECT
    rule_no,
    brand,
    replace(alternative, '\b', '(?:^|$|[ #-])') AS pattern,
    regexp_extract(regexp_replace(alternative, '.\?', '#', 'g'), '^\\b(\pL+)', 1) AS fragment
FROM (SELECT *, unnest(string_split(lower(brand_pattern), '|')) AS alternative FROM brand_rules)
