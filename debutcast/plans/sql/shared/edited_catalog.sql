last_edits AS (
    SELECT * FROM catalog_edits
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited_catalog AS (
    SELECT * FROM product_catalog ANTI JOIN last_edits USING (product_id)
    UNION ALL
    SELECT * EXCLUDE (edit_id, edited_at, received_at, is_delete) FROM last_edits WHERE NOT is_delete
)
