SELECT 'cost_without_session' AS issue, session_id AS row_id, cost AS amount
FROM session_costs ANTI JOIN session_sources USING (session_id)
UNION ALL
SELECT 'session_without_cost', session_id, NULL
FROM session_sources ANTI JOIN session_costs USING (session_id)
UNION ALL
SELECT 'conversion_without_session', conv_id, revenue
FROM conversions ANTI JOIN session_sources USING (user_id)
