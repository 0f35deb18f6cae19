-- Stored chat text with entities replaced and white space runs collapsed.
SELECT chat_id,
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(chat,
    '&#39;|&#x27;|&#x2019;|&apos;', '''', 'g'),
    '&quot;', '"', 'g'),
    '&amp;', '&', 'g'),
    '&nbsp;|&#160;|\x{A0}', ' ', 'g'),
    '[ \t\n\r\f]+', ' ', 'g') AS chat
FROM conversation_store
