SELECT conv_id AS conversion_id, session_id, event_at AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement,
       (position = length)::INT AS conversion, impression_interaction, position
FROM touches
