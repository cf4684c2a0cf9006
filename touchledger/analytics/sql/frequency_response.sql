SELECT channel_name, exposure, count(*) AS sessions, count(*) FILTER (followed) AS converted,
       avg(followed::INT) AS conversion_rate, coalesce(sum(cost), 0)::DECIMAL(28, 4) AS cost
FROM (
    SELECT channel_name, cost,
           least(10, row_number() OVER (
               PARTITION BY user_id, channel_name ORDER BY event_at, session_id
           ))::INT AS exposure,
           session_id IN (
               SELECT session_id FROM touches WHERE conv_at <= event_at + INTERVAL 7 DAYS
           ) AS followed
    FROM sessions WHERE event_at IS NOT NULL
)
GROUP BY ALL
