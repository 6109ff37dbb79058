-- Autocorrelations with Bartlett's 95% band.
-- uses: series_differences
WITH centred AS (
    SELECT
        series_id,
        t,
        if(freq = 'M', 36, 52) AS last_lag,
        CASE WHEN min(interest) OVER series < max(interest) OVER series
             THEN interest - avg(interest) OVER series END AS deviation
    FROM series_differences JOIN trend_requests USING (series_id)
    WINDOW series AS (PARTITION BY series_id)
),
covariances AS (
    SELECT
        series_id,
        (own.t - earlier.t)::INT AS lag,
        count(*) AS n_pairs,
        sum(own.deviation * earlier.deviation) AS covariance
    FROM centred AS own JOIN centred AS earlier USING (series_id)
    WHERE own.t - earlier.t BETWEEN 0 AND own.last_lag
    GROUP BY ALL
),
correlations AS (
    SELECT *, first(n_pairs) OVER lags AS n, covariance / first(covariance) OVER lags AS r
    FROM covariances
    WINDOW lags AS (PARTITION BY series_id ORDER BY lag)
)
SELECT
    series_id,
    lag,
    if(abs(r) < 1e-12, 0, r) AS acf,
    CASE WHEN r IS NULL THEN NULL
         WHEN lag = 0 THEN 0
         ELSE 1.959964 * sqrt((1 + 2 * sum(if(lag > 0, r * r, 0)) OVER earlier_lags) / n)
    END AS band
FROM correlations
WINDOW earlier_lags AS (
    PARTITION BY series_id ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
