SELECT channel_name, coded_cost, corrected_cost,
       coded_cost / nullif(corrected_cost, 0) AS cost_factor, coded_revenue, corrected_revenue
FROM (
    SELECT channel_name, sum(cost)::DOUBLE AS coded_cost, sum(ihc_revenue) AS coded_revenue
    FROM coded_ledger GROUP BY ALL
)
JOIN (
    SELECT channel_name, sum(cost)::DOUBLE AS corrected_cost, sum(ihc_revenue) AS corrected_revenue
    FROM ledger GROUP BY ALL
) USING (channel_name)
