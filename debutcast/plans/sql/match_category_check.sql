SELECT query_product_id, count(DISTINCT product_id) AS catalog_matches,
       count(DISTINCT product_id) FILTER (c.category = n.category AND c.subcategory = n.subcategory)
           AS agreeing_matches,
       agreeing_matches > 0 AS passed, passed AND agreeing_matches = catalog_matches AS all_agree
FROM analog_matches
LEFT JOIN product_catalog c ON product_id = matched_product_id
LEFT JOIN new_products n ON new_product_id = query_product_id
GROUP BY query_product_id
