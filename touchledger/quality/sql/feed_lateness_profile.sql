WITH firsts AS (
    SELECT table_name, moment::DATE AS date,
           floor((epoch_us(received_at) - epoch_us(moment)) / 1e6)::BIGINT AS delay
    FROM (
        SELECT 'session_feed', session_id, event_at, received_at, delivery_id
        FROM session_deliveries
        UNION ALL
        SELECT 'conversion_feed', conv_id, conv_at, received_at, delivery_id FROM order_deliveries
    ) arrivals (table_name, id, moment, received_at, delivery_id)
    WHERE id IS NOT NULL AND moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY received_at, delivery_id) = 1
)
SELECT table_name, date, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 3599) AS within_hour,
       count(*) FILTER (delay BETWEEN 3600 AND 86399) AS within_day,
       count(*) FILTER (delay >= 86400) AS later, max(delay) AS max_delay_seconds
FROM firsts
GROUP BY ALL
