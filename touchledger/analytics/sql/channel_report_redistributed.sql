WITH shares AS (
    SELECT channel_name, event_date, revenue, sum(score) OVER (PARTITION BY conv_id) AS total,
           if(total = 0, 1 / length, coalesce(credit, 0) / total) AS share
    FROM touches
    JOIN (SELECT conv_id, session_id, sum(credit_after) AS credit FROM redistributed GROUP BY ALL)
        USING (conv_id, session_id)
)
SELECT channel_name, event_date AS date, coalesce(sum(cost), 0)::DOUBLE AS cost,
       coalesce(sum(share), 0) AS ihc, coalesce(sum(share * revenue), 0) AS ihc_revenue
FROM (SELECT * FROM sessions UNION ALL BY NAME SELECT * FROM shares)
GROUP BY ALL
