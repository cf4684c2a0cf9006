SELECT session_id, channel_name, event_date AS date, count(*) AS repeats,
       sum(cost)::DOUBLE AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
FROM coded_ledger
GROUP BY ALL
