${current_actuals},
monthly_pairs AS (
    SELECT DISTINCT item_id, month_start, item_type, age, promo_weeks, oos_weeks, monthly_units_p50 AS f,
           units_actual_month AS a
    FROM monthly_forecasts JOIN current_actuals USING (item_id, month_start)
    WHERE f IS NOT NULL AND a IS NOT NULL
)
