WITH edits AS (
    SELECT DISTINCT edit_id, edited_at, product_id,
           if(is_delete, NULL, struct_pack(product_id, style_code, like_cluster, brand, title, category, subcategory,
                                           gender, season, fit, color, material, price_tier, price_usd, description))
               AS new_row
    FROM catalog_edits
),
transitions AS (
    SELECT edit_id, if(row_number() OVER history = 1, snapshot_row, lag(new_row) OVER history) AS old_row, new_row
    FROM edits LEFT JOIN (SELECT product_id, c AS snapshot_row FROM product_catalog c) USING (product_id)
    WINDOW history AS (PARTITION BY product_id ORDER BY edited_at, edit_id)
    QUALIFY old_row IS DISTINCT FROM new_row
)
SELECT edit_id, if(new_row IS NULL, 'delete', 'update_preimage') AS change_type, unnest(old_row)
FROM transitions WHERE old_row IS NOT NULL
UNION ALL
SELECT edit_id, if(old_row IS NULL, 'insert', 'update_postimage'), unnest(new_row)
FROM transitions WHERE new_row IS NOT NULL
