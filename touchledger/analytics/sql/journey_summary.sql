SELECT conv_id, user_id, count(*) AS sessions, count(DISTINCT channel_name) AS channels,
       arg_min(channel_name, position) AS first_channel,
       arg_max(channel_name, position) AS last_channel,
       min(event_at) AS first_at, max(event_at) AS last_at,
       max(date_diff('second', event_at, conv_at)) AS seconds_to_convert,
       max(date_diff('second', previous_at, event_at)) AS longest_gap_seconds
FROM (
    SELECT *, lag(event_at) OVER (PARTITION BY conv_id ORDER BY position) AS previous_at
    FROM touches
)
GROUP BY ALL
