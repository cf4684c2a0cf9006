WITH merged_costs AS (
    SELECT * FROM latest_costs
    UNION ALL
    SELECT * FROM session_costs ANTI JOIN latest_costs USING (session_id)
), appended_orders AS (
    SELECT * FROM purchases
    UNION ALL BY NAME
    (SELECT * FROM order_deliveries ANTI JOIN conversions USING (conv_id)
     WHERE is_complete
     QUALIFY row_number() OVER (PARTITION BY conv_id ORDER BY received_at, delivery_id) = 1)
), credit AS (
    SELECT channel_name, event_date, revenue,
           if(sum(score) OVER journey = 0, 1 / count(*) OVER journey,
              score / sum(score) OVER journey) AS ihc
    FROM merged_sessions JOIN appended_orders USING (user_id)
    WHERE event_at < conv_at
    WINDOW journey AS (PARTITION BY conv_id)
)
SELECT *, nullif(cost / ihc, 'nan') AS cpo, nullif(ihc_revenue / cost, 'nan') AS roas
FROM (
    SELECT channel_name, event_date AS date, coalesce(sum(cost), 0)::DOUBLE AS cost,
           coalesce(sum(e.ihc), 0) AS ihc, coalesce(sum(e.ihc * revenue), 0) AS ihc_revenue
    FROM (
        SELECT * FROM merged_sessions LEFT JOIN merged_costs USING (session_id)
        UNION ALL BY NAME
        SELECT * FROM credit
    ) e
    GROUP BY ALL
)
