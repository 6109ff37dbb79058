-- Observed values with their first differences.
-- uses: interest_series
SELECT
    series_id,
    row_number() OVER timeline AS t,
    period_date,
    interest,
    lag(interest) OVER timeline AS previous,
    interest - previous AS difference,
    (period_date - lag(period_date) OVER timeline)::INT AS days_since
FROM interest_series
WHERE interest IS NOT NULL
WINDOW timeline AS (PARTITION BY series_id ORDER BY period_date)
