SELECT session_id, cost FROM cost_feed
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, delivery_id DESC) = 1
