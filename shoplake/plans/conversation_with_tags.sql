-- Stored conversations joined with stored tag records on chat id.
SELECT c.chat_id, c.chat_start_time, c.operating_system, c.chat_closed_by, c.happiness_rating,
  c.contains_unmatched_response, c.asked_to_speak_with_agent, t.type, t.tags, t.ticket_id
FROM conversation_store c JOIN tag_store t ON c.chat_id = t.chat_id
