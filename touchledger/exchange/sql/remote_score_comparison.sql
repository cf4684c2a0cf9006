SELECT channel_label, count(*) AS examples, sum(ihc) AS remote_ihc, sum(credit) AS local_ihc
FROM (
    SELECT channel_label, ihc,
           coalesce(impression_interaction * initializer_weight + holder_engagement * holder_weight
                    + closer_engagement * closer_weight, 0) AS score,
           if(sum(score) OVER journey = 0, 1 / count(*) OVER journey,
              score / sum(score) OVER journey) AS credit
    FROM examples LEFT JOIN channel_weights ON channel = channel_label
    WINDOW journey AS (PARTITION BY reply_id, conversion_id)
)
GROUP BY ALL
