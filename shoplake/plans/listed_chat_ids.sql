-- Distinct listed ids, their number of listings and the department of their first page.
WITH items AS (
  SELECT page_id, department_id, unnest(json_extract(body, '$.data[*]')) AS item FROM listing_pages
),
li AS (
  SELECT page_id, department_id, item->>'id' AS chat_id, item->>'status' AS status,
    make_timestamp(TRY_CAST(item->>'start_time' AS BIGINT) * 1000) AS start_time
  FROM items
)
SELECT chat_id, count(*) AS n_listings, arg_min(department_id, page_id) AS department_id
FROM li WHERE chat_id IS NOT NULL GROUP BY chat_id
