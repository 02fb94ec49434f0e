WITH ${current_actuals}
SELECT item_id, count(units_actual_month)::INT AS months_reported, sum(units_actual_month)::BIGINT AS units_6m,
       months_reported = 6 AS is_complete, units_actual_6m_target, units_actual_6m_target = units_6m AS label_agrees
FROM scale_features LEFT JOIN (SELECT * FROM current_actuals WHERE age < 6) USING (item_id)
GROUP BY item_id, units_actual_6m_target
