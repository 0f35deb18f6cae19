-- Local (UTC+1) and UTC calendar dates of each stored chat start.
SELECT chat_id, start_time,
  CAST((start_time AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS DATE) AS local_date,
  CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS utc_date
FROM tag_store
