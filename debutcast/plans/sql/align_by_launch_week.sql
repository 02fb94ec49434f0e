SELECT DISTINCT item_id, month_start,
       month(DATE '2024-01-01' + 7 * (launch_abs_week - 1))::INT AS actual_launch_month,
       actual_launch_month AS min_launch_month, 0 AS normalized_month,
       (month(month_start) - min_launch_month + if(min_launch_month - month(month_start) > 6, 12, 0))::INT
           AS sales_month_offset
FROM monthly_actuals JOIN scale_features USING (item_id)
WHERE launch_abs_week IS NOT NULL
