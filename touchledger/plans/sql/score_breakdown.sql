SELECT conv_id, session_id, channel_name, initializer::DOUBLE AS initializer,
       holder::DOUBLE AS holder, closer::DOUBLE AS closer, ihc
FROM coded_touches
