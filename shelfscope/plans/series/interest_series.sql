-- One regular series per request, gap months included.
WITH points AS (
    SELECT
        series_id,
        freq ILIKE 'm%' AS is_monthly,
        if(is_monthly, last_day(point_date), point_date) AS period_date,
        interest
    FROM interest_points JOIN trend_requests USING (series_id)
    WHERE point_date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY series_id, point_date ORDER BY fetched_at DESC, interest DESC NULLS LAST
    ) = 1
),
months AS (
    SELECT
        series_id,
        unnest(generate_series(
            date_trunc('month', min(period_date)), max(period_date), INTERVAL 1 MONTH
        )) AS first_day
    FROM points
    WHERE is_monthly
    GROUP BY series_id
),
calendar AS (
    SELECT series_id, period_date FROM points
    UNION SELECT series_id, last_day(first_day) FROM months
)
SELECT
    series_id,
    period_date,
    sum(interest) / count(interest) AS interest,
    count(interest) AS n_points
FROM calendar LEFT JOIN points USING (series_id, period_date)
GROUP BY series_id, period_date
