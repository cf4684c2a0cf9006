SELECT lookback_days, channel_name, count(DISTINCT conv_id) AS conversions,
       sum(credit) AS ihc, sum(credit * revenue) AS ihc_revenue
FROM (
    SELECT *, if(sum(score) OVER journey = 0, 1 / count(*) OVER journey,
                 score / sum(score) OVER journey) AS credit
    FROM (SELECT *, unnest([1, 7, 14, 30, 60]) AS lookback_days FROM touches)
    WHERE date_diff('second', event_at, conv_at) <= lookback_days * 86400
    WINDOW journey AS (PARTITION BY conv_id, lookback_days)
)
GROUP BY ALL
