SELECT kind, from_channel, to_channel, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY kind = 'start', from_channel) AS share
FROM (
    SELECT if(position = 1, 'start', 'step') AS kind,
           lag(channel_name, 1, '') OVER (PARTITION BY conv_id ORDER BY position) AS from_channel,
           channel_name AS to_channel
    FROM touches
    UNION ALL
    SELECT 'end', channel_name, '' FROM touches WHERE position = length
)
GROUP BY kind, from_channel, to_channel
