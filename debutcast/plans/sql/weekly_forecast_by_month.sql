SELECT new_product_id, month_start, count(*)::INT AS weeks_covered, max(week_start) AS last_week,
       sum(weekly_units_p50) AS monthly_units_p50
FROM (${weekly_analog_forecast})
GROUP BY ALL
