-- Each series' months split into trend, season and remainder, for the period that fits best.
WITH points AS (
    SELECT series_id, last_day(point_date) AS period_date, interest
    FROM interest_points JOIN trend_requests USING (series_id)
    WHERE point_date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY series_id, point_date ORDER BY fetched_at DESC, interest DESC NULLS LAST
    ) = 1
),
months AS (
    SELECT
        series_id,
        period_date,
        12 * year(period_date) + month(period_date) AS t,
        sum(interest) / count(interest) AS interest
    FROM points
    WHERE points.interest IS NOT NULL
    GROUP BY series_id, period_date
),
trends AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY series_id) AS n,
        avg(interest) OVER (
            PARTITION BY series_id ORDER BY t RANGE BETWEEN 12 PRECEDING AND 12 FOLLOWING
        ) AS trend
    FROM months
),
candidates AS (
    SELECT
        *,
        if(period = 1, 0, median(interest - trend) OVER phase) AS seasonal
    FROM (SELECT *, unnest(generate_series(1, 36)) AS period FROM trends)
    WHERE period = 1 OR 3 * period <= n
    WINDOW phase AS (PARTITION BY series_id, period, t % period)
),
criteria AS (
    SELECT
        series_id,
        period,
        n * ln(greatest(avg((interest - trend - seasonal) ** 2), 1e-9))
            + period * ln(n) AS criterion
    FROM candidates
    GROUP BY series_id, period, n
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY criterion, period) = 1
)
SELECT
    series_id,
    period_date,
    interest,
    period::INT AS period,
    if(abs(trend) < 1e-9, 0, trend) AS trend,
    if(abs(seasonal) < 1e-9, 0, seasonal) AS seasonal,
    if(abs(interest - trend - seasonal) < 1e-9, 0, interest - trend - seasonal) AS remainder
FROM candidates JOIN criteria USING (series_id, period)
