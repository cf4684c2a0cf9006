SELECT *, nullif(cost / ihc, 'nan') AS cpo, nullif(ihc_revenue / cost, 'nan') AS roas
FROM (
    SELECT ['channel_month', 'channel', 'month', 'total'][grouping(name, period) + 1] AS level,
           coalesce(name, 'all') AS channel_name, coalesce(period, 'all') AS month,
           sum(cost)::DOUBLE AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
    FROM (
        SELECT channel_name AS name, if(day IS NULL, 'invalid', event_date[:7]) AS period,
               cost, ihc, ihc_revenue
        FROM ledger
    )
    GROUP BY CUBE (name, period)
    HAVING count(*) > 0
)
