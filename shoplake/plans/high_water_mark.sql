-- Latest stored chat start, or a day before 2025-01-01 00:00 UTC when none.
SELECT coalesce(max(start_time) AT TIME ZONE 'UTC', TIMESTAMP '2024-12-31 00:00:00') AS last_start_time FROM tag_store
