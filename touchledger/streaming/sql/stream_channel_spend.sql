SELECT channel_name, event_date AS date, count(*) AS sessions, count(cost) AS costed_sessions,
       coalesce(sum(cost), 0)::DECIMAL(28, 4) AS cost
FROM latest_sessions LEFT JOIN latest_costs USING (session_id)
GROUP BY ALL
