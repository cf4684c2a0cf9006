-- Every session with its credit and attributed revenue over all corrected journeys.
SELECT s.* REPLACE (coalesce(s.cost, 0) AS cost),
       coalesce(credit, 0) AS ihc, coalesce(earned, 0) AS ihc_revenue
FROM sessions s
LEFT JOIN (
    SELECT session_id, sum(ihc) AS credit, sum(ihc * revenue) AS earned FROM touches GROUP BY ALL
) USING (session_id)
