WITH ${signatures}
SELECT new_product_id, count(*)::INT AS months_observed, sum(units_actual_month)::BIGINT AS units_to_date,
       sum(shape_share) AS share_to_date, avg(scale_units) AS initial_units_6m,
       if(share_to_date > 0, units_to_date / share_to_date, NULL) AS revised_units_6m
FROM new_products
JOIN current_actuals ON item_id = new_product_id
JOIN signatures ON query_product_id = new_product_id AND normalized_month = age
WHERE units_actual_month IS NOT NULL
GROUP BY new_product_id
