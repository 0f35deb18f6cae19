-- Landed rows whose body is not a JSON object.
SELECT 'chat_details' AS source, chat_id, fetched_at, run_id, body FROM chat_details
WHERE NOT coalesce(json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{'), false)
UNION ALL
SELECT 'chat_exports', chat_id, fetched_at, run_id, body FROM chat_exports
WHERE NOT coalesce(json_valid(body) AND regexp_matches(body, '^[ \t\n\r]*\{'), false)
