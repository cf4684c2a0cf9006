SELECT * EXCLUDE (received_at) FROM items
UNION ALL BY NAME
SELECT reply_id, request_id, status_code, if(document IS NULL, 'malformed', 'empty') AS kind,
       0 AS position
FROM reply_documents
WHERE len(scored) + len(failed) = 0
