SELECT *, nullif(cost / ihc, 'nan') AS cpo, nullif(ihc_revenue / cost, 'nan') AS roas
FROM (
    SELECT grid.channel_name, date, coalesce(sum(cost), 0)::DOUBLE AS cost,
           coalesce(sum(ihc), 0) AS ihc, coalesce(sum(ihc_revenue), 0) AS ihc_revenue
    FROM (
        SELECT channel_name, unnest((SELECT list(DISTINCT day) FROM sessions)) AS date
        FROM (SELECT DISTINCT channel_name FROM sessions)
    ) grid
    LEFT JOIN ledger l ON l.channel_name = grid.channel_name AND day BETWEEN date - 6 AND date
    WHERE date IS NOT NULL
    GROUP BY ALL
)
