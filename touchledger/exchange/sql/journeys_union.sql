SELECT 'supplied' AS origin, * EXCLUDE (request_id, sent_at, position) FROM records
UNION ALL
SELECT 'own', conv_id, session_id, event_at, channel_name, holder_engagement, closer_engagement,
       (position = length)::INT, impression_interaction
FROM touches
