-- Corrected journeys after the feeds' latest versions are applied.
SELECT conv_id, session_id, channel_name, event_date, revenue,
       if(sum(score) OVER journey = 0, 1 / count(*) OVER journey, score / sum(score) OVER journey)
           AS ihc
FROM merged_sessions
JOIN (
    SELECT * FROM latest_orders
    UNION ALL BY NAME
    SELECT * FROM purchases ANTI JOIN latest_orders USING (conv_id)
) USING (user_id)
WHERE event_at < conv_at
WINDOW journey AS (PARTITION BY conv_id)
