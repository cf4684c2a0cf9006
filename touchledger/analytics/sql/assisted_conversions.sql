SELECT channel_name, count(*) FILTER (closes) AS closed, count(*) FILTER (NOT closes) AS assisted,
       count(*) FILTER (fills) AS alone,
       sum(if(closes, revenue, 0))::DECIMAL(28, 4) AS closed_revenue,
       sum(if(closes, 0, revenue))::DECIMAL(28, 4) AS assisted_revenue,
       assisted / nullif(closed, 0) AS assist_ratio
FROM (
    SELECT conv_id, channel_name, revenue,
           bool_or(position = length) AS closes, count(*) = max(length) AS fills
    FROM touches GROUP BY ALL
)
GROUP BY channel_name
