SELECT *, sum(ihc) OVER (PARTITION BY channel_name ORDER BY lag_days)
          / nullif(sum(ihc) OVER (PARTITION BY channel_name), 0) AS cumulative_share
FROM (
    SELECT channel_name, (conv_day - day)::INT AS lag_days,
           sum(t.ihc) AS ihc, sum(t.ihc * revenue) AS ihc_revenue
    FROM touches t GROUP BY ALL
)
