-- As-coded journeys: sessions with a cost row at or after the order's time of day.
SELECT *, (initializer + holder + closer) / 3 AS ihc,
       row_number() OVER (PARTITION BY conv_id ORDER BY time, session_id) AS position
FROM sessions JOIN purchases USING (user_id)
WHERE has_cost_row AND time >= conv_clock
