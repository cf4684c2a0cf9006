SELECT channel_name, event_date AS date,
       sum(cost)::DOUBLE AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
FROM ledger
GROUP BY ALL
