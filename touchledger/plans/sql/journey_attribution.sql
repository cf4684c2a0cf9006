SELECT conv_id, session_id, ihc FROM coded_touches
