-- Exchange-rate answers that quote both tenge and rupee as positive numbers.
WITH answers AS (
    SELECT
        snapshot_id,
        fetched_at,
        CASE WHEN json_valid(body) THEN body::JSON -> 'rates' END AS rates
    FROM fx_snapshots
    WHERE http_status = 200
)
SELECT
    *,
    TRY_CAST((rates -> 'KZT')::VARCHAR AS DOUBLE) AS kzt_per_usd,
    TRY_CAST((rates -> 'INR')::VARCHAR AS DOUBLE) AS inr_per_usd,
    kzt_per_usd / inr_per_usd AS kzt_per_inr
FROM answers
WHERE kzt_per_usd > 0 AND inr_per_usd > 0
