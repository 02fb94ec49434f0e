WITH ${current_actuals}
SELECT item_id, month_start, month(month_start)::INT AS launch_month, age AS months_since_launch, title,
       units_actual_month, promo_weeks
FROM current_actuals
