-- Closed dept-sales chats listed with a start in November 2024, with their earliest listed start.
WITH items AS (
  SELECT page_id, department_id, unnest(json_extract(body, '$.data[*]')) AS item FROM listing_pages
),
li AS (
  SELECT page_id, department_id, item->>'id' AS chat_id, item->>'status' AS status,
    make_timestamp(TRY_CAST(item->>'start_time' AS BIGINT) * 1000) AS start_time
  FROM items
)
SELECT chat_id, min(start_time) AS start_time
FROM li
WHERE department_id = 'dept-sales' AND status = 'closed' AND chat_id IS NOT NULL
  AND start_time BETWEEN TIMESTAMP '2024-11-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59.999'
GROUP BY chat_id
