-- Each priced feed line at the rates of its own time and at the current ones.
-- uses: feed_value_parsing, usable_snapshots, current_snapshot
WITH timeline AS (
    SELECT * FROM usable_snapshots
    QUALIFY row_number() OVER (PARTITION BY fetched_at ORDER BY snapshot_id DESC) = 1
),
sightings AS (
    SELECT row_id, scraped_at, price_inr, (SELECT kzt_per_inr FROM current_snapshot) AS rate_now
    FROM listing_feed JOIN feed_value_parsing USING (row_id)
    WHERE status = 'ok'
)
SELECT
    row_id,
    scraped_at,
    price_inr,
    snapshot_id,
    round(price_inr * kzt_per_inr, 2) AS price_kzt_then,
    round(price_inr * rate_now, 2) AS price_kzt_now,
    rate_now / kzt_per_inr AS rate_ratio
FROM sightings ASOF LEFT JOIN timeline ON scraped_at >= fetched_at
