SELECT channel_name, event_date AS date, count(*) FILTER (old != new) AS changed_sessions,
       sum(old)::DECIMAL(28, 4) AS cost_before, sum(new)::DECIMAL(28, 4) AS cost_after
FROM (
    SELECT channel_name, event_date, coalesce(s.cost, 0) AS old,
           coalesce(if(f.session_id IS NULL, s.cost, f.cost), 0) AS new
    FROM sessions s LEFT JOIN latest_costs f ON f.session_id = s.session_id
)
GROUP BY ALL
HAVING changed_sessions > 0
