SELECT model, channel_name, sum(share) AS orders, sum(share * revenue) AS revenue
FROM (
    SELECT channel_name, revenue, ihc, (position = 1)::DOUBLE AS first_touch,
           (position = length)::DOUBLE AS last_touch, 1 / length AS linear,
           CASE WHEN length < 3 THEN 1 / length WHEN position IN (1, length) THEN 0.4
                ELSE 0.2 / (length - 2) END AS position_based
    FROM touches
) UNPIVOT (share FOR model IN (ihc, first_touch, last_touch, linear, position_based))
GROUP BY ALL
