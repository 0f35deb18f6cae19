-- Listed ids lacking a readable details row or a readable export row.
WITH items AS (
  SELECT page_id, department_id, unnest(json_extract(body, '$.data[*]')) AS item FROM listing_pages
),
li AS (
  SELECT page_id, department_id, item->>'id' AS chat_id, item->>'status' AS status,
    make_timestamp(TRY_CAST(item->>'start_time' AS BIGINT) * 1000) AS start_time
  FROM items
),
ids AS (SELECT DISTINCT chat_id FROM li WHERE chat_id IS NOT NULL),
det AS (SELECT DISTINCT chat_id FROM chat_details WHERE coalesce(json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{'), false)),
exp AS (SELECT DISTINCT chat_id FROM chat_exports WHERE coalesce(json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{'), false))
SELECT ids.chat_id, det.chat_id IS NOT NULL AS has_details, exp.chat_id IS NOT NULL AS has_export
FROM ids LEFT JOIN det USING (chat_id) LEFT JOIN exp USING (chat_id)
WHERE det.chat_id IS NULL OR exp.chat_id IS NULL
