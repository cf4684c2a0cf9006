SELECT table_name, column_name, total_rows, total_rows - filled AS null_rows,
       total_rows = filled AS passed
FROM (
    SELECT 'session_feed' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM session_feed
    UNION ALL BY NAME
    SELECT 'cost_feed' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM cost_feed
    UNION ALL BY NAME
    SELECT 'conversion_feed' AS table_name, count(*) AS total_rows, count(COLUMNS(*))
    FROM conversion_feed
) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
WHERE column_name NOT IN ('delivery_id', 'received_at', 'cost')
