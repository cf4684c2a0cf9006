SELECT user_id, max(burst) AS peak_sessions, count(*) AS sessions,
       coalesce(sum(cost), 0)::DECIMAL(28, 4) AS cost,
       (SELECT count(*) FROM conversions c WHERE c.user_id = s.user_id) AS conversions
FROM (
    SELECT user_id, cost, count(event_at) OVER (
               PARTITION BY user_id ORDER BY event_at
               RANGE BETWEEN INTERVAL 1799 SECONDS PRECEDING AND CURRENT ROW
           ) AS burst
    FROM sessions
) s
GROUP BY user_id
HAVING peak_sessions >= 5
