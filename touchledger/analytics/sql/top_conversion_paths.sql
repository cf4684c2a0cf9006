WITH steps AS (
    SELECT * FROM touches
    QUALIFY channel_name IS DISTINCT FROM
            lag(channel_name) OVER (PARTITION BY conv_id ORDER BY position)
),
journeys AS (
    SELECT conv_id, revenue AS amount, string_agg(channel_name, ' > ' ORDER BY position) AS path
    FROM steps GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, sum(amount) DESC, min(conv_id)))::INT
           AS path_rank,
       path, count(*) AS conversions, sum(amount)::DECIMAL(28, 4) AS revenue,
       count(*) / sum(count(*)) OVER () AS share
FROM journeys
GROUP BY path
QUALIFY path_rank <= 100
