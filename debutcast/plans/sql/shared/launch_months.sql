${current_actuals},
-- The first six months of the items that have units in all of them and a positive total.
launch_months AS (
    SELECT item_id, age, month_start, oos_weeks, units_actual_month AS units,
           (sum(units_actual_month) OVER item)::BIGINT AS total
    FROM current_actuals
    WHERE age < 6
    WINDOW item AS (PARTITION BY item_id)
    QUALIFY count(units_actual_month) OVER item = 6 AND total > 0
)
