WITH ${current_actuals},
${fiscal_periods},
months AS (
    SELECT item_id, date_trunc('week', last_day(month_start) + 7)::DATE AS boundary_date,
           (sum(coalesce(units_actual_month, 0)) OVER (PARTITION BY item_id ORDER BY month_start))::BIGINT
               AS monthly_units
    FROM current_actuals
),
periods AS (
    SELECT DISTINCT item_id, last_day + 1 AS boundary_date,
           (sum(coalesce(units_actual_period, 0)) OVER (PARTITION BY item_id ORDER BY last_day))::BIGINT AS period_units
    FROM (SELECT DISTINCT * FROM period_actuals) JOIN fiscal_periods ON period_start BETWEEN first_day AND last_day
)
SELECT *, monthly_units = period_units AS agrees FROM months JOIN periods USING (item_id, boundary_date)
