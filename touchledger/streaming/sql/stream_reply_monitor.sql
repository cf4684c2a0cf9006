SELECT time_bucket(INTERVAL 15 MINUTES, received_at) - to_minutes(back) AS window_start,
       count(*) AS replies, count(*) FILTER (document IS NULL) AS malformed,
       count(document) - count(*) FILTER (status_code BETWEEN 200 AND 299) AS refused,
       sum(len(scored))::BIGINT AS scored_items, sum(len(failed))::BIGINT AS failed_items
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM reply_documents)
GROUP BY ALL
