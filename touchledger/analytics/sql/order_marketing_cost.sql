SELECT conv_id, user_id, revenue, count(session_id) AS sessions,
       count(*) FILTER (cost > 0) AS paid_sessions, coalesce(sum(share), 0) AS marketing_cost
FROM conversions
LEFT JOIN (
    SELECT conv_id, session_id, cost, cost / count(*) OVER (PARTITION BY session_id) AS share
    FROM touches
) USING (conv_id)
GROUP BY ALL
