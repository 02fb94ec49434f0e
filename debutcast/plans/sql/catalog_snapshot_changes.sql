WITH ${edited_catalog}
SELECT if(product_id IN (SELECT product_id FROM edited_catalog), 'update_preimage', 'delete') AS change_type, *
FROM (SELECT * FROM product_catalog EXCEPT SELECT * FROM edited_catalog)
UNION ALL
SELECT if(product_id IN (SELECT product_id FROM product_catalog), 'update_postimage', 'insert'), *
FROM (SELECT * FROM edited_catalog EXCEPT SELECT * FROM product_catalog)
