WITH ${signatures},
members AS (SELECT * FROM launch_months JOIN product_catalog ON product_id = item_id),
options AS (
    SELECT new_product_id, normalized_month, 'analogs' AS basis, analog_count AS item_count, shape_share, 1 AS choice
    FROM new_products JOIN signatures ON query_product_id = new_product_id
    UNION ALL
    SELECT new_product_id, age, 'cluster', count(*), avg(units / total), 2
    FROM new_products JOIN members ON like_cluster = intended_like_cluster GROUP BY new_product_id, age
    UNION ALL
    SELECT new_product_id, age, 'subcategory', count(*), avg(units / total), 3
    FROM new_products JOIN members USING (category, subcategory) GROUP BY new_product_id, age
    UNION ALL
    SELECT new_product_id, age, 'catalog', count(*), avg(units / total), 4
    FROM new_products, members GROUP BY new_product_id, age
)
SELECT * EXCLUDE (choice) FROM options QUALIFY choice = min(choice) OVER (PARTITION BY new_product_id)
