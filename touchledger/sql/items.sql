-- The scored and failed items of all replies; a wrongly typed field is null.
SELECT reply_id, request_id, received_at, status_code, kind, position::INT AS position,
       if(json_type(i, 'conversion_id') = 'VARCHAR', i ->> 'conversion_id', NULL) AS conversion_id,
       if(kind = 'value' AND json_type(i, 'session_id') = 'VARCHAR', i ->> 'session_id', NULL)
           AS session_id,
       if(kind = 'value' AND json_type(i, 'ihc') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(i ->> 'ihc' AS DOUBLE), NULL) AS ihc,
       if(kind = 'failure' AND json_type(i, 'reason') = 'VARCHAR', i ->> 'reason', NULL) AS reason
FROM (
    SELECT * EXCLUDE (document, scored, failed),
           'value' AS kind, unnest(scored) AS i, generate_subscripts(scored, 1) AS position
    FROM reply_documents
    UNION ALL
    SELECT * EXCLUDE (document, scored, failed),
           'failure', unnest(failed), generate_subscripts(failed, 1)
    FROM reply_documents
)
