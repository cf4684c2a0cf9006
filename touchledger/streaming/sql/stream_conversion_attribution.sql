SELECT conv_id, session_id,
       if(sum(score) OVER journey = 0, 1 / count(*) OVER journey, score / sum(score) OVER journey)
           AS ihc,
       ihc * revenue AS ihc_revenue
FROM sessions JOIN latest_orders USING (user_id)
WHERE event_at < conv_at
WINDOW journey AS (PARTITION BY conv_id)
