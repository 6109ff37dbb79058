-- Each request's file name and the extent of its series.
-- uses: interest_series
WITH names AS (
    SELECT
        series_id,
        coalesce(
            nullif(trim(regexp_replace(lower(term), '[^a-z0-9а-яё]+', '_', 'g'), '_'), ''), 'term'
        ) AS slug,
        'trends_' || slug || '_' || coalesce(nullif(geo, ''), 'WW') || '.csv' AS file_name,
        count(*) OVER (PARTITION BY file_name) > 1 AS name_shared
    FROM trend_requests
)
SELECT
    names.*,
    count(period_date) AS n_rows,
    count(period_date) - count(interest) AS n_gaps,
    min(period_date) AS first_date,
    max(period_date) AS last_date
FROM names LEFT JOIN interest_series USING (series_id)
GROUP BY ALL
