WITH ranked AS (
    SELECT *, row_number() OVER (
                  PARTITION BY week_start ORDER BY round(roas, 6) DESC, channel_name
              )::INT AS roas_rank
    FROM (
        SELECT date_trunc('week', day)::DATE AS week_start, channel_name,
               sum(cost)::DOUBLE AS cost, sum(ihc_revenue) / sum(cost) AS roas
        FROM ledger WHERE day IS NOT NULL GROUP BY ALL
    )
    WHERE cost > 0
)
SELECT this.*, last.roas_rank AS previous_rank
FROM ranked this
LEFT JOIN ranked last
    ON last.channel_name = this.channel_name AND last.week_start = this.week_start - 7
