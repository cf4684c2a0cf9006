SELECT conv_id, session_id, ihc FROM merged_touches
