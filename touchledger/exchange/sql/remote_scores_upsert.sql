SELECT conversion_id AS conv_id, session_id, arg_max(ihc, position) AS ihc, reply_id
FROM (
    SELECT * FROM items
    WHERE conversion_id IS NOT NULL AND session_id IS NOT NULL AND ihc IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY conversion_id ORDER BY received_at DESC, reply_id DESC) = 1
)
GROUP BY ALL
