WITH ${edited_catalog},
${vectors},
wanted AS (SELECT * FROM edited_catalog WHERE trim(description, ' ') != '')
SELECT product_id, 'add' AS sync_action FROM wanted ANTI JOIN product_embeddings USING (product_id)
UNION ALL
SELECT product_id, 'refresh'
FROM wanted JOIN product_embeddings USING (product_id) LEFT JOIN product_catalog c USING (product_id)
WHERE product_id NOT IN (SELECT product_id FROM vectors) OR c.description IS DISTINCT FROM wanted.description
UNION ALL
SELECT product_id, 'drop'
FROM product_embeddings
WHERE product_id NOT IN (SELECT product_id FROM wanted UNION SELECT new_product_id FROM new_products)
