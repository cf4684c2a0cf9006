SELECT user_id, count(DISTINCT session_id) AS open_sessions,
       min(event_at) AS first_at, max(event_at) AS last_at,
       last(channel_name ORDER BY event_at, delivery_id) AS last_channel
FROM session_deliveries s
WHERE is_complete AND event_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM order_deliveries o
    WHERE o.is_complete AND o.user_id = s.user_id AND conv_at > event_at
)
GROUP BY ALL
