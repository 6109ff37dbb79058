-- Every positive rate of the current snapshot.
-- uses: current_snapshot
SELECT
    currency,
    TRY_CAST((rates -> currency)::VARCHAR AS DOUBLE) AS per_usd,
    kzt_per_usd / per_usd AS kzt_per_unit,
    snapshot_id,
    fetched_at
FROM (SELECT *, unnest(json_keys(rates)) AS currency FROM current_snapshot)
WHERE per_usd > 0
