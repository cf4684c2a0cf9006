-- Every valid time text, with its time.
SELECT (TIME '00:00:00' + to_seconds(range))::VARCHAR AS text, text::TIME AS time FROM range(86400)
