WITH ${reports},
compared AS (
    SELECT *, avg(units) FILTER (NOT on_promo) OVER (PARTITION BY item_id, door_id) AS baseline
    FROM door_weeks
    WHERE NOT out_of_stock
)
SELECT category, subcategory, count(*) AS promo_door_weeks, sum(units)::BIGINT AS promo_units,
       sum(baseline) AS baseline_units, if(baseline_units > 0, promo_units / baseline_units, NULL) AS lift
FROM compared JOIN product_catalog ON product_id = item_id
WHERE on_promo AND baseline IS NOT NULL
GROUP BY category, subcategory
