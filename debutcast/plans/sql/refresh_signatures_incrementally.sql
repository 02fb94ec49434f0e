WITH ${signatures}
SELECT query_product_id, normalized_month, shape_share,
       query_product_id IN (
           SELECT query_product_id FROM analog_matches JOIN monthly_actuals ON item_id = matched_product_id
           WHERE loaded_at >= TIMESTAMP '2026-03-01'
       ) AS refreshed
FROM signatures
