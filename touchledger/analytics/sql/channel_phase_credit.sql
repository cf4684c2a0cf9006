SELECT channel_name, touches, i::DOUBLE AS initializer, h::DOUBLE AS holder, c::DOUBLE AS closer,
       CASE WHEN i IS NULL OR (i = 0 AND h = 0 AND c = 0) THEN NULL
            WHEN i >= h AND i >= c THEN 'initializer'
            WHEN h >= c THEN 'holder' ELSE 'closer' END AS main_phase
FROM (
    SELECT channel_name, count(*) AS touches,
           sum(initializer) AS i, sum(holder) AS h, sum(closer) AS c
    FROM touches GROUP BY ALL
)
