-- Each reply once; document is null unless the reply is a JSON object.
SELECT reply_id, request_id, received_at,
       if(json_type(parsed) = 'OBJECT', parsed, NULL) AS document,
       if(json_type(document, 'statusCode') LIKE '%INT',
          try_cast(document ->> 'statusCode' AS INT), NULL) AS status_code,
       coalesce(json_extract(document, '$.value[*]'), []) AS scored,
       coalesce(json_extract(document, '$.partialFailureErrors[*]'), []) AS failed
FROM (SELECT DISTINCT *, try_cast(reply_json AS JSON) AS parsed FROM scoring_replies)
