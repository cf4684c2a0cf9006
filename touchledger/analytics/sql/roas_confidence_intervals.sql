SELECT channel_name, users, roas, roas - margin AS roas_low, roas + margin AS roas_high
FROM (
    SELECT channel_name, roas, count(*) AS users,
           1.96 * sqrt(sum(pow(r - roas * c, 2))) / sum(c) AS margin
    FROM (
        SELECT *, sum(r) OVER channel / sum(c) OVER channel AS roas
        FROM (
            SELECT channel_name, user_id, sum(cost) AS c, sum(ihc_revenue) AS r
            FROM ledger GROUP BY ALL
        )
        WINDOW channel AS (PARTITION BY channel_name)
        QUALIFY sum(c) OVER channel > 0
    )
    GROUP BY channel_name, roas
)
