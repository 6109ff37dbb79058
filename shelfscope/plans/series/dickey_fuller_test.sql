-- The plain Dickey-Fuller regression of every series.
-- uses: series_differences
WITH lines AS (
    SELECT
        series_id, regr_slope(difference, previous) AS b, regr_intercept(difference, previous) AS a
    FROM series_differences
    GROUP BY series_id
    HAVING count(*) >= 4 AND min(previous) < max(previous)
),
fits AS (
    SELECT
        series_id,
        b,
        count(difference) AS nobs,
        sum(pow(difference - a - b * previous, 2)) AS residual_squares,
        var_pop(previous) * count(previous) AS level_squares
    FROM series_differences LEFT JOIN lines USING (series_id)
    GROUP BY series_id, b
)
SELECT
    series_id,
    nobs,
    CASE WHEN residual_squares >= 1e-9 THEN b END AS slope,
    CASE WHEN residual_squares >= 1e-9 THEN sqrt(residual_squares / (nobs - 2) / level_squares) END
        AS std_error,
    slope / std_error AS df_stat
FROM fits
