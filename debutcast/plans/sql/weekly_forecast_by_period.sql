SELECT new_product_id, fiscal_period, period_start, count(*)::INT AS weeks_covered, max(week_start) AS last_week,
       sum(weekly_units_p50) AS period_units_p50
FROM (${weekly_analog_forecast})
GROUP BY ALL
