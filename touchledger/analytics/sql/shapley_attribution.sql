SELECT channel_name, sum(1 / players) AS orders, sum(revenue / players) AS revenue
FROM (
    SELECT *, count(*) OVER (PARTITION BY conv_id) AS players
    FROM (SELECT DISTINCT conv_id, channel_name, revenue FROM touches)
)
GROUP BY ALL
