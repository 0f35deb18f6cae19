-- Next pull window after the high-water mark, at now = 2025-01-01 00:00 UTC.
WITH m AS (
  SELECT coalesce(max(start_time) AT TIME ZONE 'UTC', TIMESTAMP '2024-12-31 00:00:00') + INTERVAL 1 MILLISECOND AS f
  FROM tag_store
),
w AS (SELECT f AS from_time, least(f + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND, TIMESTAMP '2025-01-01 00:00:00') AS to_time FROM m)
SELECT from_time, to_time, epoch_ms(from_time) AS from_ms, epoch_ms(to_time) AS to_ms,
  CAST(from_time + INTERVAL 1 HOUR AS DATE) AS label
FROM w
