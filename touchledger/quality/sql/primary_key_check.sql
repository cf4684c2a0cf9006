SELECT table_name, key_1, key_2, count(*) AS occurrences, count(DISTINCT message) AS deliveries
FROM (
    SELECT 'session_feed', session_id, '', delivery_id FROM session_feed
    UNION ALL SELECT 'cost_feed', session_id, '', delivery_id FROM cost_feed
    UNION ALL SELECT 'conversion_feed', conv_id, '', delivery_id FROM conversion_feed
    UNION ALL SELECT 'scoring_replies', conversion_id, session_id, reply_id
    FROM items JOIN scoring_replies USING (reply_id)
) keys (table_name, key_1, key_2, message)
WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
