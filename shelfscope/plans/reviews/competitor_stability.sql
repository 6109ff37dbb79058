-- Spread of the positive share and trend of the negative share per competitor.
-- uses: competitor_months
WITH figures AS (
    SELECT
        competitor,
        count(*) AS n_months,
        sum(n_reviews)::BIGINT AS n_reviews,
        avg(share_positive) AS mean_positive_share,
        stddev_samp(share_positive) AS spread,
        if(count(*) > 1, regr_slope(share_negative, month_no), NULL) AS slope
    FROM competitor_months
    GROUP BY competitor
)
SELECT
    * EXCLUDE (spread, slope),
    if(spread < 1e-12, 0, spread) AS volatility,
    if(abs(slope) < 1e-12, 0, slope) AS negative_trend
FROM figures
