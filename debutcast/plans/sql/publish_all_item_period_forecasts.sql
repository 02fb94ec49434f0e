WITH ${period_forecast}
SELECT new_product_id AS item_id, 'NEW' AS item_type, nullif(title, '') AS title, fiscal_period, period_start,
       period_units_p50
FROM period_forecast JOIN new_products USING (new_product_id)
UNION ALL
SELECT DISTINCT * REPLACE (nullif(title, '') AS title) FROM period_forecasts WHERE item_type = 'HIST'
