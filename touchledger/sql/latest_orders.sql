SELECT * FROM order_deliveries
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY received_at DESC, delivery_id DESC) = 1
