-- The snapshot that a run converts with.
-- uses: usable_snapshots
SELECT * FROM usable_snapshots ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
