-- Every session, repeated for each of its as-coded journeys and each order of its user.
SELECT s.session_id, s.user_id, s.channel_name, s.event_date, coalesce(s.cost, 0) AS cost,
       coalesce(t.ihc, 0) AS ihc, coalesce(t.ihc * c.revenue, 0) AS ihc_revenue
FROM sessions s
LEFT JOIN coded_touches t ON t.session_id = s.session_id
LEFT JOIN conversions c ON c.user_id = s.user_id
