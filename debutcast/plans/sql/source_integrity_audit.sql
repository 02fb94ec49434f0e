WITH all_rows AS (
    SELECT 'monthly_actuals' AS table_name, item_id, copies
    FROM (SELECT *, count(*) AS copies FROM monthly_actuals GROUP BY ALL)
    UNION ALL
    SELECT 'period_actuals', item_id, copies FROM (SELECT *, count(*) AS copies FROM period_actuals GROUP BY ALL)
    UNION ALL
    SELECT 'scale_features', item_id, copies FROM (SELECT *, count(*) AS copies FROM scale_features GROUP BY ALL)
    UNION ALL
    SELECT 'monthly_forecasts', item_id, copies FROM (SELECT *, count(*) AS copies FROM monthly_forecasts GROUP BY ALL)
    UNION ALL
    SELECT 'period_forecasts', item_id, copies FROM (SELECT *, count(*) AS copies FROM period_forecasts GROUP BY ALL)
    UNION ALL
    SELECT 'weekly_door_sales', item_id, copies FROM (SELECT *, count(*) AS copies FROM weekly_door_sales GROUP BY ALL)
),
audited AS (
    SELECT unnest(['monthly_actuals', 'period_actuals', 'scale_features', 'monthly_forecasts', 'period_forecasts',
                   'weekly_door_sales']) AS table_name
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
       coalesce(sum(copies) FILTER (item_id IS NULL), 0)::BIGINT AS null_id_rows,
       count(DISTINCT item_id) AS distinct_ids,
       count(DISTINCT item_id) FILTER (product_id IS NULL AND new_product_id IS NULL) AS unknown_ids,
       (SELECT count(*) FROM product_catalog) - count(DISTINCT product_id) AS catalog_products_missing
FROM audited
LEFT JOIN all_rows USING (table_name)
LEFT JOIN product_catalog ON product_id = item_id
LEFT JOIN new_products ON new_product_id = item_id
GROUP BY table_name
