WITH used AS (
    SELECT * FROM records
    WHERE conversion_id || session_id || timestamp || holder_engagement || closer_engagement
          || impression_interaction IS NOT NULL
    QUALIFY position = min(position) OVER (PARTITION BY request_id, conversion_id, session_id)
),
rules AS (
    SELECT request_id, phase, rule ->> 'direction' AS direction,
           if(json_type(rule, 'receive_threshold') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
              try_cast(rule ->> 'receive_threshold' AS DOUBLE), NULL) AS threshold,
           [x ->> '$' FOR x IN json_extract(rule, '$.redistribution_channel_labels[*]')
            IF json_type(x) = 'VARCHAR'] AS labels
    FROM (
        SELECT request_id, phase, document -> 'redistribution_parameter' -> phase AS rule
        FROM (SELECT *, unnest(['initializer', 'holder', 'closer']) AS phase FROM request_documents)
    )
),
credits AS (
    SELECT request_id, conversion_id, session_id, phase, credit, direction, threshold,
           (timestamp, session_id) AS place,
           coalesce(list_contains(labels, channel_label), false) AS listed
    FROM (
        SELECT *, unnest(['initializer', 'holder', 'closer']) AS phase,
               unnest([impression_interaction * initializer_weight,
                       holder_engagement * holder_weight,
                       closer_engagement * closer_weight])::DOUBLE AS credit
        FROM used LEFT JOIN channel_weights ON channel = channel_label
    )
    JOIN rules USING (request_id, phase)
),
transfers AS (
    SELECT request_id, conversion_id, d.session_id AS donor, r.session_id AS receiver,
           d.credit / count(*) OVER (PARTITION BY request_id, conversion_id, phase, d.session_id)
               AS amount
    FROM credits d JOIN credits r USING (request_id, conversion_id, phase)
    WHERE d.listed AND NOT r.listed AND r.credit >= r.threshold
      AND CASE d.direction WHEN 'earlier_sessions_only' THEN r.place < d.place
                           WHEN 'later_sessions_only' THEN r.place > d.place
                           WHEN 'any_session' THEN true END
)
SELECT request_id, conversion_id, session_id, sum(credit) / 3 AS ihc
FROM (
    SELECT request_id, conversion_id, session_id, credit FROM credits
    UNION ALL SELECT request_id, conversion_id, receiver, amount FROM transfers
    UNION ALL SELECT request_id, conversion_id, donor, -amount FROM transfers
)
GROUP BY ALL
