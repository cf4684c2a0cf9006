SELECT *, 'unchanged' AS change FROM session_sources ANTI JOIN latest_sessions USING (session_id)
UNION ALL
SELECT f.*, CASE WHEN s.session_id IS NULL THEN 'inserted'
                 WHEN f = s THEN 'unchanged' ELSE 'updated' END
FROM (SELECT * EXCLUDE (delivery_id, received_at, event_at, is_complete) FROM latest_sessions) f
LEFT JOIN session_sources s ON s.session_id = f.session_id
