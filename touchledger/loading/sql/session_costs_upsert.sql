SELECT coalesce(f.session_id, s.session_id) AS session_id,
       if(f.session_id IS NULL, s.cost, f.cost) AS cost, s.cost AS previous_cost,
       CASE WHEN s.session_id IS NULL THEN 'inserted'
            WHEN f.session_id IS NOT NULL AND f.cost IS DISTINCT FROM s.cost THEN 'updated'
            ELSE 'unchanged' END AS change
FROM session_costs s FULL JOIN latest_costs f ON f.session_id = s.session_id
