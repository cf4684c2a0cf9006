SELECT channel_name, outcome, count(*) AS sessions, count(DISTINCT user_id) AS users,
       coalesce(sum(cost), 0)::DECIMAL(28, 4) AS cost
FROM (
    SELECT *, CASE WHEN event_at IS NULL THEN 'invalid_time'
                   WHEN user_id NOT IN (SELECT user_id FROM purchases WHERE conv_at IS NOT NULL)
                       THEN 'never_converted'
                   WHEN session_id IN (SELECT session_id FROM touches) THEN 'in_journey'
                   ELSE 'after_last_conversion' END AS outcome
    FROM sessions
)
GROUP BY ALL
