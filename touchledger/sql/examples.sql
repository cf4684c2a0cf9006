-- Sent sessions beside the score that a reply gave them.
SELECT DISTINCT request_id, conversion_id, session_id, reply_id, channel_label,
       holder_engagement, closer_engagement, impression_interaction, ihc
FROM records JOIN items USING (request_id, conversion_id, session_id)
WHERE channel_label || holder_engagement || closer_engagement || impression_interaction || ihc
      IS NOT NULL
