WITH merged_costs AS (
    SELECT * FROM latest_costs
    UNION ALL
    SELECT * FROM session_costs ANTI JOIN latest_costs USING (session_id)
)
SELECT *, nullif(cost / ihc, 'nan') AS cpo, nullif(ihc_revenue / cost, 'nan') AS roas
FROM (
    SELECT channel_name, event_date AS date, coalesce(sum(cost), 0)::DOUBLE AS cost,
           coalesce(sum(e.ihc), 0) AS ihc, coalesce(sum(e.ihc * revenue), 0) AS ihc_revenue
    FROM (
        SELECT * FROM merged_sessions LEFT JOIN merged_costs USING (session_id)
        UNION ALL BY NAME
        SELECT * FROM merged_touches
    ) e
    GROUP BY ALL
)
