SELECT table_name, column_name, count(*) AS total_rows,
       count(*) - count(value) AS null_rows, count(DISTINCT value) AS distinct_values
FROM (
    SELECT 'session_sources' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM session_sources)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'session_costs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM session_costs)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'conversions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM conversions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
