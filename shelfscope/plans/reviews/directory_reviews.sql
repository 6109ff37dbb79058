-- Reviews of the business directory.
-- uses: response_items
SELECT * EXCLUDE (item) REPLACE (
    coalesce(nullif(item ->> 'date_created', ''), created_at) AS created_at
)
FROM response_items
WHERE source = 'directory'
