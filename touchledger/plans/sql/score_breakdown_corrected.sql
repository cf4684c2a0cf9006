SELECT conv_id, session_id, channel_name, initializer::DOUBLE AS initializer,
       holder::DOUBLE AS holder, closer::DOUBLE AS closer,
       (sum(score) OVER (PARTITION BY conv_id))::DOUBLE AS journey_score,
       length AS journey_sessions, ihc, ihc * revenue AS ihc_revenue
FROM touches
