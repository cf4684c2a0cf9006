SELECT DISTINCT delivery_id, received_at, session_id, user_id, event_at, channel_name,
       holder_engagement, closer_engagement, impression_interaction
FROM session_deliveries
WHERE is_complete AND event_at IS NOT NULL
