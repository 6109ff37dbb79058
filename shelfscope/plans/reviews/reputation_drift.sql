-- Each competitor's months against the calendar month before.
-- uses: competitor_months
WITH changes AS (
    SELECT
        own.* EXCLUDE (month_no, share_positive),
        own.n_reviews - earlier.n_reviews AS volume_change,
        own.share_negative - earlier.share_negative AS negative_step,
        own.mean_rating - earlier.mean_rating AS rating_step
    FROM competitor_months AS own
    LEFT JOIN competitor_months AS earlier
        ON earlier.competitor = own.competitor AND earlier.month_no = own.month_no - 1
)
SELECT
    * EXCLUDE (negative_step, rating_step),
    if(abs(negative_step) < 1e-9, 0, negative_step) AS negative_change,
    if(abs(rating_step) < 1e-9, 0, rating_step) AS rating_change,
    coalesce(negative_change > 0, false) AS worsening,
    coalesce(rating_change < 0 AND volume_change > 0, false) AS reputation_risk
FROM changes
