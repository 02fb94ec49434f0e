WITH ${signatures}
SELECT new_product_id, age AS normalized_month,
       (date_trunc('month', planned_launch_date) + to_months(age))::DATE AS month_start,
       median(units) AS monthly_units_p50, min(units) AS units_low, max(units) AS units_high, count(*) AS analog_count
FROM analog_months JOIN new_products ON new_product_id = query_product_id
GROUP BY new_product_id, age, planned_launch_date
