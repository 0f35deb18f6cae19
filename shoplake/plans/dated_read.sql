-- Stored conversations whose UTC day lies in November 2024.
SELECT chat_id, chat_start_time, chat_end_time, operating_system, first_message, visitor_name, visitor_email,
  happiness_rating, feedback, chat_closed_by, chat, run_timestamp, contains_unmatched_response, asked_to_speak_with_agent
FROM conversation_store
WHERE CAST(chat_start_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
