-- Landed, readable and bad rows, distinct readable chats and distinct runs per landed table.
WITH d AS (
  SELECT 'chat_details' AS source, chat_id, run_id,
    coalesce(json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{'), false) AS ok
  FROM chat_details
  UNION ALL
  SELECT 'chat_exports', chat_id, run_id,
    coalesce(json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{'), false)
  FROM chat_exports
)
SELECT source, count(*) AS n_rows, count(*) FILTER (WHERE ok) AS n_readable,
  count(*) FILTER (WHERE NOT ok) AS n_bad, count(DISTINCT chat_id) FILTER (WHERE ok) AS n_chats,
  count(DISTINCT run_id) AS n_runs
FROM d GROUP BY source
