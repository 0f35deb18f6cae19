-- Stored conversations whose UTC day is on or after 2024-12-02 (today 2025-01-01 minus 30 days), or unknown.
SELECT chat_id, chat_start_time, chat_end_time, operating_system, first_message, visitor_name, visitor_email,
  happiness_rating, feedback, chat_closed_by, chat, run_timestamp, contains_unmatched_response, asked_to_speak_with_agent
FROM conversation_store
WHERE chat_start_time IS NULL OR CAST(chat_start_time AT TIME ZONE 'UTC' AS DATE) >= DATE '2024-12-02'
