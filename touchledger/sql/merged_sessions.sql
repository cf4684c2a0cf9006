-- The stored sessions with the feed's latest versions applied.
SELECT session_id, user_id, event_date, event_at, channel_name,
       coalesce(impression_interaction::DECIMAL(20) * initializer_weight
                + holder_engagement::DECIMAL(20) * holder_weight
                + closer_engagement::DECIMAL(20) * closer_weight, 0) AS score
FROM (
    SELECT * FROM latest_sessions
    UNION ALL BY NAME
    SELECT * FROM sessions ANTI JOIN latest_sessions USING (session_id)
)
LEFT JOIN channel_weights ON channel = channel_name
