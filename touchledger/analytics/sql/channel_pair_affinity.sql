WITH present AS (
    SELECT *, count(*) OVER (PARTITION BY channel_name) AS reach
    FROM (SELECT DISTINCT conv_id, channel_name, revenue FROM touches)
)
SELECT a.channel_name AS channel_a, b.channel_name AS channel_b, count(*) AS journeys,
       a.reach AS journeys_a, b.reach AS journeys_b, sum(a.revenue)::DECIMAL(28, 4) AS revenue,
       count(*) * (SELECT count(DISTINCT conv_id) FROM present) / (a.reach * b.reach) AS lift
FROM present a JOIN present b ON a.conv_id = b.conv_id AND a.channel_name < b.channel_name
GROUP BY a.channel_name, b.channel_name, a.reach, b.reach
