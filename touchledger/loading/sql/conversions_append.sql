SELECT *, false AS appended FROM conversions
UNION ALL
SELECT conv_id, user_id, conv_date, conv_time, revenue, true
FROM order_deliveries ANTI JOIN conversions USING (conv_id)
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY received_at, delivery_id) = 1
