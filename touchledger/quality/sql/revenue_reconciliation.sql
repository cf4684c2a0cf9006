SELECT conv_date, status, count(*) AS conversions, sum(revenue)::DECIMAL(28, 4) AS revenue
FROM (
    SELECT *, CASE WHEN conv_at IS NULL THEN 'invalid_time'
                   WHEN user_id NOT IN (SELECT user_id FROM session_sources) THEN 'unknown_user'
                   WHEN conv_id IN (SELECT conv_id FROM touches) THEN 'attributed'
                   ELSE 'no_earlier_session' END AS status
    FROM purchases
)
GROUP BY ALL
