SELECT conversion_id, count(DISTINCT request_id) AS requests,
       last(request_id ORDER BY sent_at, request_id) AS last_request_id,
       max(sent_at) AS last_sent_at,
       if(conversion_id IN (SELECT conversion_id FROM items WHERE kind = 'failure'),
          'failed', 'unanswered') AS state
FROM records ANTI JOIN (SELECT * FROM items WHERE ihc IS NOT NULL) USING (conversion_id)
WHERE conversion_id IS NOT NULL
GROUP BY conversion_id
