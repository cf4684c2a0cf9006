SELECT session_id, conv_id, credit AS ihc, credit * revenue AS ihc_revenue
FROM (
    SELECT *, if(sum(score) OVER journey = 0, 1 / count(*) OVER journey,
                 score / sum(score) OVER journey) AS credit
    FROM (
        SELECT * FROM touches
        QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY conv_at, conv_id) = 1
    )
    WINDOW journey AS (PARTITION BY conv_id)
)
