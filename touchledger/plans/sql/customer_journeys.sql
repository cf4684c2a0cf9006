SELECT conv_id AS conversion_id, session_id, DATE '1970-01-01' + time AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement,
       (cost IS NOT NULL)::INT AS conversion, impression_interaction, position
FROM coded_touches
