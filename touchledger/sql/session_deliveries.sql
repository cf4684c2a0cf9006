-- Every row of the session feed with its parsed time.
SELECT f.*, day + time AS event_at,
       session_id || user_id || event_date || event_time || channel_name || holder_engagement
           || closer_engagement || impression_interaction IS NOT NULL AS is_complete
FROM session_feed f
LEFT JOIN calendar ON calendar.text = event_date
LEFT JOIN clock ON clock.text = event_time
