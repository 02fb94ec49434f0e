WITH ${reports},
${fiscal_periods}
SELECT item_id, fiscal_year, period_number AS fiscal_period,
       if(row_number() OVER in_order = 1, min(week), first_day) AS period_start,
       sum(units)::BIGINT AS units_actual_period,
       count(DISTINCT week) FILTER (on_promo) AS promo_weeks, count(DISTINCT week) FILTER (out_of_stock) AS oos_weeks
FROM reports JOIN fiscal_periods ON week BETWEEN first_day AND last_day
GROUP BY item_id, fiscal_year, period_number, first_day
WINDOW in_order AS (PARTITION BY item_id ORDER BY first_day)
QUALIFY row_number() OVER in_order <= 6
