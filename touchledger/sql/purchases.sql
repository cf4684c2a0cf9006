-- Every conversion with its parsed time.
SELECT c.*, day AS conv_day, time AS conv_clock, day + time AS conv_at
FROM conversions c
LEFT JOIN calendar ON calendar.text = conv_date
LEFT JOIN clock ON clock.text = conv_time
