WITH ${monthly_pairs},
pairs AS (
    SELECT category AS grouped_by, f, a
    FROM monthly_pairs LEFT JOIN product_catalog ON product_id = item_id
    WHERE item_type = 'HIST'
),
${errors}
SELECT * RENAME (grouped_by AS category) FROM errors
