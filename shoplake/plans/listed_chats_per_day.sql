-- Closed listed chats per department and local (UTC+1) day.
WITH items AS (
  SELECT page_id, department_id, unnest(json_extract(body, '$.data[*]')) AS item FROM listing_pages
),
li AS (
  SELECT page_id, department_id, item->>'id' AS chat_id, item->>'status' AS status,
    make_timestamp(TRY_CAST(item->>'start_time' AS BIGINT) * 1000) AS start_time
  FROM items
)
SELECT department_id, CAST(start_time + INTERVAL 1 HOUR AS DATE) AS day,
  count(DISTINCT chat_id) AS n_chats, count(*) AS n_items
FROM li WHERE status = 'closed' AND chat_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
