SELECT new_product_id, intended_like_cluster, count(product_id) AS member_count,
       count(units_actual_6m_target) AS labelled_count, avg(units_actual_6m_target) AS mean_units_6m,
       median(units_actual_6m_target) AS median_units_6m
FROM new_products
LEFT JOIN product_catalog ON like_cluster = intended_like_cluster
LEFT JOIN scale_features ON item_id = product_id
GROUP BY ALL
