WITH ${edited_catalog}
SELECT DISTINCT query_product_id, matched_product_id,
       CASE WHEN e.product_id IS NULL THEN 'removed'
            WHEN e.category IS DISTINCT FROM c.category OR e.subcategory IS DISTINCT FROM c.subcategory
                THEN 'recategorized'
            WHEN e.description IS DISTINCT FROM c.description THEN 'text_changed' END AS reason
FROM analog_matches
JOIN product_catalog c ON c.product_id = matched_product_id
LEFT JOIN edited_catalog e ON e.product_id = matched_product_id
WHERE reason IS NOT NULL
