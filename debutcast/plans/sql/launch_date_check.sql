SELECT item_id, launch_date, weekofyear(launch_date)::INT AS iso_week, launch_abs_week, first_month,
       launch_abs_week = iso_week AS week_agrees, first_month = date_trunc('month', launch_date) AS month_agrees
FROM (SELECT item_id, min(period_start) AS launch_date FROM period_actuals GROUP BY item_id)
LEFT JOIN (SELECT item_id, min(month_start) AS first_month FROM monthly_actuals GROUP BY item_id) USING (item_id)
LEFT JOIN scale_features USING (item_id)
