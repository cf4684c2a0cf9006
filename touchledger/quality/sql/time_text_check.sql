SELECT table_name, row_id, day + time AS moment,
       CASE WHEN day IS NULL AND time IS NULL THEN 'bad_both' WHEN day IS NULL THEN 'bad_date'
            WHEN time IS NULL THEN 'bad_time' ELSE 'ok' END AS status
FROM (
    SELECT 'session_sources' AS table_name, session_id AS row_id, day, time FROM sessions
    UNION ALL
    SELECT 'conversions', conv_id, conv_day, conv_clock FROM purchases
)
