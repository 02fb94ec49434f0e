WITH pairs AS (
    SELECT DISTINCT item_id, period_start, period_forecasts.fiscal_period AS grouped_by, period_units_p50 AS f,
           units_actual_period AS a
    FROM period_forecasts JOIN period_actuals USING (item_id, period_start)
    WHERE item_type = 'HIST' AND f IS NOT NULL AND a IS NOT NULL
),
${errors}
SELECT * RENAME (grouped_by AS fiscal_period) FROM errors
