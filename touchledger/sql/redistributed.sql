-- Each touch's credit per phase before and after the stored rules.
WITH roles AS (
    SELECT conv_id, session_id, position, phase, direction, credit,
           coalesce(list_contains(redistribution_channel_labels, channel_name), false) AS gives,
           coalesce(NOT gives AND credit >= receive_threshold, false) AS receives
    FROM (
        SELECT *, unnest(['initializer', 'holder', 'closer']) AS phase,
               unnest([initializer, holder, closer]) AS credit
        FROM touches
    )
    LEFT JOIN redistribution_rules USING (phase)
),
portions AS (
    SELECT *, if(gives, credit / nullif(CASE direction
                  WHEN 'earlier_sessions_only' THEN count(*) FILTER (receives) OVER up_to_here
                  WHEN 'later_sessions_only' THEN count(*) FILTER (receives) OVER from_here
                  WHEN 'any_session' THEN count(*) FILTER (receives) OVER journey
              END, 0), NULL) AS portion
    FROM roles
    WINDOW journey AS (PARTITION BY conv_id, phase),
           up_to_here AS (PARTITION BY conv_id, phase ORDER BY position),
           from_here AS (PARTITION BY conv_id, phase ORDER BY position DESC)
)
SELECT conv_id, session_id, phase, direction, credit::DOUBLE AS credit_before,
       if(portion IS NULL, credit, 0) + if(receives, coalesce(CASE direction
           WHEN 'earlier_sessions_only' THEN sum(portion) OVER from_here
           WHEN 'later_sessions_only' THEN sum(portion) OVER up_to_here
           WHEN 'any_session' THEN sum(portion) OVER journey
       END, 0), 0) AS credit_after
FROM portions
WINDOW journey AS (PARTITION BY conv_id, phase),
       up_to_here AS (PARTITION BY conv_id, phase ORDER BY position),
       from_here AS (PARTITION BY conv_id, phase ORDER BY position DESC)
