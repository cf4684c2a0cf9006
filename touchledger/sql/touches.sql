-- Corrected journeys: each order with each earlier session of its user, and that session's share.
SELECT *,
       row_number() OVER (PARTITION BY conv_id ORDER BY event_at, session_id) AS position,
       count(*) OVER journey AS length,
       if(sum(score) OVER journey = 0, 1 / count(*) OVER journey, score / sum(score) OVER journey)
           AS ihc
FROM sessions JOIN purchases USING (user_id)
WHERE event_at < conv_at
WINDOW journey AS (PARTITION BY conv_id)
