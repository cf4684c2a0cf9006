SELECT channel_name, date, cost, baseline::DOUBLE AS baseline,
       if(cost > baseline, 'spike', 'drop') AS kind
FROM (
    SELECT *, median(cost::DECIMAL(30, 5)) OVER recent AS baseline, count(*) OVER recent AS days
    FROM (
        SELECT channel_name, day AS date, coalesce(sum(cost), 0)::DECIMAL(28, 4) AS cost
        FROM sessions WHERE day IS NOT NULL GROUP BY ALL
    )
    WINDOW recent AS (PARTITION BY channel_name ORDER BY date
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
) days
WHERE days.days >= 7 AND days.baseline > 0
  AND (cost > 3 * days.baseline OR 3 * cost < days.baseline)
