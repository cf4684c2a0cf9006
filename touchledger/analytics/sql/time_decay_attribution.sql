SELECT conv_id, session_id, age_seconds,
       weight / sum(weight) OVER (PARTITION BY conv_id) AS credit, credit * amount AS revenue
FROM (
    SELECT conv_id, session_id, revenue AS amount,
           date_diff('second', event_at, conv_at) AS age_seconds,
           pow(0.5, (age_seconds - min(age_seconds) OVER (PARTITION BY conv_id)) / 604800) AS weight
    FROM touches
)
