-- The journey records of all requests; a wrongly typed field is null.
SELECT request_id, sent_at, position::INT AS position,
       if(json_type(r, 'conversion_id') = 'VARCHAR', r ->> 'conversion_id', NULL) AS conversion_id,
       if(json_type(r, 'session_id') = 'VARCHAR', r ->> 'session_id', NULL) AS session_id,
       if(regexp_full_match(r ->> 'timestamp', '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
          AND (r ->> 'timestamp') >= '0001',
          try_cast(r ->> 'timestamp' AS TIMESTAMP), NULL) AS timestamp,
       if(json_type(r, 'channel_label') = 'VARCHAR', r ->> 'channel_label', NULL) AS channel_label,
       if(json_type(r, 'holder_engagement') LIKE '%INT',
          try_cast(r ->> 'holder_engagement' AS INT), NULL) AS holder_engagement,
       if(json_type(r, 'closer_engagement') LIKE '%INT',
          try_cast(r ->> 'closer_engagement' AS INT), NULL) AS closer_engagement,
       if(json_type(r, 'conversion') LIKE '%INT',
          try_cast(r ->> 'conversion' AS INT), NULL) AS conversion,
       if(json_type(r, 'impression_interaction') LIKE '%INT',
          try_cast(r ->> 'impression_interaction' AS INT), NULL) AS impression_interaction
FROM (
    SELECT request_id, sent_at, unnest(list) AS r, generate_subscripts(list, 1) AS position
    FROM (SELECT *, json_extract(document, '$.customer_journeys[*]') AS list FROM request_documents)
)
