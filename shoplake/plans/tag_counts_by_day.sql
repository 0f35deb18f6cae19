-- Chats carrying each exact tag per UTC day of start.
WITH t AS (
  SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS start_date, unnest(list_distinct(tags)) AS tag
  FROM tag_store WHERE start_time IS NOT NULL
)
SELECT start_date, tag, count(*) AS n_chats FROM t GROUP BY start_date, tag
