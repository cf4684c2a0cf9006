SELECT channel_name, hour_start,
       count(*) FILTER (on_time) AS sessions, count(*) FILTER (NOT on_time) AS late_sessions
FROM (
    SELECT channel_name, date_trunc('hour', event_at) AS hour_start, session_id,
           bool_or(received_at <= event_at + INTERVAL 24 HOURS) AS on_time
    FROM session_deliveries
    WHERE session_id IS NOT NULL AND channel_name IS NOT NULL AND event_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
