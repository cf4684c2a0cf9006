SELECT * FROM session_deliveries
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, delivery_id DESC) = 1
