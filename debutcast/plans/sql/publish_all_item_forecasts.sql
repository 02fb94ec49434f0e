WITH ${signatures}
SELECT new_product_id AS item_id, 'NEW' AS item_type, nullif(title, '') AS title, month_start, monthly_units_p50
FROM analog_forecasts JOIN new_products USING (new_product_id)
WHERE month_start IS NOT NULL
UNION ALL
SELECT DISTINCT * REPLACE (nullif(title, '') AS title) FROM monthly_forecasts WHERE item_type = 'HIST'
