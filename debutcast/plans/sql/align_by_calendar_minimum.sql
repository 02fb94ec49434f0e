WITH ${current_actuals}
SELECT item_id, month_start, month(month_start)::INT AS launch_month,
       min(launch_month) OVER (PARTITION BY item_id) AS actual_launch_month,
       launch_month - actual_launch_month AS normalized_month, units_actual_month
FROM current_actuals
