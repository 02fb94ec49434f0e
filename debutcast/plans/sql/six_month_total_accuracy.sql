WITH months AS (
    SELECT DISTINCT * FROM monthly_forecasts
    WHERE item_type = 'HIST'
    QUALIFY date_diff('month', min(month_start) OVER (PARTITION BY item_id), month_start) < 6
),
totals AS (
    SELECT item_id, sum(monthly_units_p50) AS forecast_units, units_actual_6m_target AS actual_units
    FROM months JOIN scale_features USING (item_id)
    WHERE units_actual_6m_target IS NOT NULL
    GROUP BY ALL
    HAVING count(monthly_units_p50) = 6
)
SELECT *, if(actual_units > 0, forecast_units / actual_units, NULL) AS forecast_ratio,
       rank() OVER (ORDER BY round(abs(forecast_units - actual_units), 3) DESC) AS miss_rank
FROM totals
