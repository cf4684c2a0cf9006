WITH kinds AS (
    SELECT conv_id, row_number() OVER (PARTITION BY user_id ORDER BY conv_at, conv_id) = 1 AS is_new
    FROM purchases WHERE conv_at IS NOT NULL
)
SELECT channel_name, coalesce(sum(spend), 0)::DOUBLE AS cost,
       coalesce(sum(ihc) FILTER (is_new), 0) AS new_orders,
       coalesce(sum(ihc) FILTER (NOT is_new), 0) AS repeat_orders,
       coalesce(sum(ihc * revenue) FILTER (is_new), 0) AS new_revenue,
       coalesce(sum(ihc * revenue) FILTER (NOT is_new), 0) AS repeat_revenue,
       cost / nullif(new_orders, 0) AS cost_per_new_customer
FROM (
    SELECT channel_name, cost AS spend FROM sessions
    UNION ALL BY NAME
    SELECT channel_name, ihc, revenue, is_new FROM touches JOIN kinds USING (conv_id)
)
GROUP BY channel_name
