SELECT session_id, channel_name, event_date AS date, cost::DOUBLE AS cost, ihc, ihc_revenue
FROM ledger
