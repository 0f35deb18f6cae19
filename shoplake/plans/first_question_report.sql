SELECT regexp_replace(replace(replace(replace(replace(replace(regexp_replace(first_message, '&#39;|&#x27;|&#x2019;|&apos;', '''', 'g'),
           '&quot;', '"'), '&amp;', '&'), '&nbsp;', ' '), '&#160;', ' '), chr(160), ' '), '[ \t\n\r\f]+', ' ', 'g') AS question,
       count(*) AS n_chats, sum(contains_unmatched_response)::BIGINT AS n_unmatched, sum(asked_to_speak_with_agent)::BIGINT AS n_agent_requests
FROM conversation_store WHERE first_message IS NOT NULL GROUP BY question
