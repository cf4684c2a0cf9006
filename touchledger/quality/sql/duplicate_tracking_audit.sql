SELECT 'session_sources' AS table_name, session_id AS row_id,
       min(session_id) OVER (PARTITION BY user_id, event_date, event_time, channel_name,
           holder_engagement, closer_engagement, impression_interaction) AS kept_id,
       cost AS amount
FROM sessions
QUALIFY row_id != kept_id
UNION ALL
SELECT 'conversions', conv_id,
       min(conv_id) OVER (PARTITION BY user_id, conv_date, conv_time, revenue) AS kept_id, revenue
FROM conversions
QUALIFY conv_id != kept_id
