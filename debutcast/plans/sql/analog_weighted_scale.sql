WITH ${weighted_matches},
analogs AS (SELECT * FROM weighted_matches JOIN scale_features USING (item_id) WHERE units_actual_6m_target IS NOT NULL)
SELECT new_product_id, count(weight) AS analog_count,
       sum(weight * a.units_actual_6m_target) / sum(weight) AS scale_units,
       own.door_count * sum(weight * a.units_actual_6m_target / a.door_count) FILTER (a.door_count > 0)
           / sum(weight) FILTER (a.door_count > 0) AS door_adjusted_units
FROM new_products
LEFT JOIN analogs a ON query_product_id = new_product_id
LEFT JOIN scale_features own ON own.item_id = new_product_id
GROUP BY new_product_id, own.door_count
