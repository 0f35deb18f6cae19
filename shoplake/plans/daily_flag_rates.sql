-- Per UTC day of chat start: chats, flags, shares and ratings of the stored conversations.
SELECT CAST(chat_start_time AT TIME ZONE 'UTC' AS DATE) AS chat_date,
  count(*) AS n_chats,
  CAST(sum(contains_unmatched_response) AS BIGINT) AS n_unmatched,
  CAST(sum(asked_to_speak_with_agent) AS BIGINT) AS n_agent_requests,
  sum(contains_unmatched_response) / count(*) AS unmatched_share,
  sum(asked_to_speak_with_agent) / count(*) AS agent_share,
  count(happiness_rating) AS n_rated,
  avg(happiness_rating) AS avg_happiness_rating
FROM conversation_store WHERE chat_start_time IS NOT NULL GROUP BY 1
