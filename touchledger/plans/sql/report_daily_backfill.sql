SELECT channel_name, day AS date,
       sum(cost)::DOUBLE AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
FROM (
    SELECT channel_name, day, coalesce(cost, 0) AS cost, 0 AS ihc, 0 AS ihc_revenue
    FROM sessions WHERE day IS NOT NULL
    UNION ALL
    SELECT channel_name, conv_day, 0, ihc, ihc * revenue FROM touches
)
GROUP BY ALL
