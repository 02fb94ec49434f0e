reports AS (
    SELECT DISTINCT report_id, item_id, door_id, date_trunc('week', week_date)::DATE AS week,
           coalesce(units, 0) AS units, on_promo IS TRUE AS on_promo, out_of_stock IS TRUE AS out_of_stock, received_at
    FROM weekly_door_sales
    WHERE item_id IS NOT NULL AND week_date IS NOT NULL
),
door_weeks AS (
    SELECT item_id, door_id, week, sum(units)::BIGINT AS units, bool_or(on_promo) AS on_promo,
           bool_or(out_of_stock) AS out_of_stock
    FROM reports
    GROUP BY ALL
)
