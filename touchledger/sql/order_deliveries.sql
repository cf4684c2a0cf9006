-- Every row of the conversion feed with its parsed time.
SELECT f.*, day + time AS conv_at,
       conv_id || user_id || conv_date || conv_time || revenue IS NOT NULL AS is_complete
FROM conversion_feed f
LEFT JOIN calendar ON calendar.text = conv_date
LEFT JOIN clock ON clock.text = conv_time
