-- Conversations, agent requests and mean rating per operating system and closer.
SELECT operating_system, chat_closed_by, count(*) AS n_chats,
  CAST(sum(asked_to_speak_with_agent) AS BIGINT) AS n_agent_requests, avg(happiness_rating) AS avg_happiness_rating
FROM conversation_store GROUP BY operating_system, chat_closed_by
