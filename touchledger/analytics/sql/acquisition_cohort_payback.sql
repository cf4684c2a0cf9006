WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY channel_name, cohort_week) AS users
    FROM (
        SELECT user_id, channel_name, event_at AS first_at,
               date_trunc('week', day)::DATE AS cohort_week
        FROM sessions WHERE event_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_at, session_id) = 1
    )
),
weeks AS (
    SELECT channel_name, cohort_week, ((day - cohort_week) // 7)::INT AS week_no, users,
           coalesce(sum(cost), 0) AS cost, sum(revenue) AS revenue
    FROM (
        SELECT members.*, day, cost, 0 AS revenue
        FROM members JOIN sessions USING (user_id) WHERE event_at IS NOT NULL
        UNION ALL
        SELECT members.*, conv_day, 0, revenue
        FROM members JOIN purchases USING (user_id) WHERE conv_at > first_at
    )
    GROUP BY ALL
)
SELECT channel_name, cohort_week, week_no, users,
       (sum(cost) OVER so_far)::DECIMAL(28, 4) AS cumulative_cost,
       (sum(revenue) OVER so_far)::DECIMAL(28, 4) AS cumulative_revenue,
       cumulative_revenue >= cumulative_cost AS paid_back
FROM weeks
WINDOW so_far AS (PARTITION BY channel_name, cohort_week ORDER BY week_no)
