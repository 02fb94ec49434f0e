WITH ${reports}
SELECT item_id, title, date_trunc('month', week)::DATE AS month_start, sum(units)::BIGINT AS units_actual_month,
       count(DISTINCT week) FILTER (on_promo) AS promo_weeks, count(DISTINCT week) FILTER (out_of_stock) AS oos_weeks
FROM reports LEFT JOIN product_catalog ON product_id = item_id
GROUP BY item_id, title, month_start
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY month_start) <= 6
