-- Reviews of the map service.
-- uses: response_items
SELECT * EXCLUDE (item) REPLACE (
    CASE WHEN (item -> 'time')::VARCHAR NOT IN ('0', '""', 'null') THEN item ->> 'time'
         ELSE item ->> 'relative_time_description' END AS created_at
)
FROM response_items
WHERE source = 'maps'
