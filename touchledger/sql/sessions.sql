-- Every session with its parsed time, cost, phase credits and score.
SELECT s.*, day, time, day + time AS event_at, cost, c.session_id IS NOT NULL AS has_cost_row,
       impression_interaction::DECIMAL(20) * initializer_weight AS initializer,
       holder_engagement::DECIMAL(20) * holder_weight AS holder,
       closer_engagement::DECIMAL(20) * closer_weight AS closer,
       coalesce(initializer + holder + closer, 0) AS score
FROM session_sources s
LEFT JOIN calendar ON calendar.text = event_date
LEFT JOIN clock ON clock.text = event_time
LEFT JOIN session_costs c ON c.session_id = s.session_id
LEFT JOIN channel_weights ON channel = channel_name
