SELECT * EXCLUDE (sent_at) FROM records
