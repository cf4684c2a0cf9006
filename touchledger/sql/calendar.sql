-- Every valid date text in the data, with its day.
SELECT text, try_cast(text AS DATE) AS day
FROM (
    SELECT event_date AS text FROM session_sources
    UNION SELECT conv_date FROM conversions
    UNION SELECT event_date FROM session_feed
    UNION SELECT conv_date FROM conversion_feed
)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_cast(text AS DATE) >= DATE '0001-01-01'
