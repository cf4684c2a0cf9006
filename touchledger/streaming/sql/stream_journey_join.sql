SELECT DISTINCT conv_id, session_id, user_id, event_at, conv_at
FROM session_deliveries JOIN order_deliveries USING (user_id)
WHERE conv_id IS NOT NULL AND session_id IS NOT NULL
  AND date_diff('second', event_at, conv_at) BETWEEN 1 AND 604800
