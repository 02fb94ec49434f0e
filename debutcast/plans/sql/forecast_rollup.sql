WITH placed AS (
    SELECT DISTINCT f.*, coalesce(n.category, c.category) AS category,
           coalesce(n.subcategory, c.subcategory) AS subcategory
    FROM monthly_forecasts f
    LEFT JOIN new_products n ON new_product_id = if(item_type = 'NEW', item_id, NULL)
    LEFT JOIN product_catalog c ON product_id = if(item_type != 'NEW', item_id, NULL)
    WHERE monthly_units_p50 IS NOT NULL
)
SELECT month_start,
       CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END
           AS rollup_level,
       category, subcategory, count(DISTINCT item_id) AS item_count, sum(monthly_units_p50) AS total_units,
       sum(if(item_type = 'NEW', monthly_units_p50, 0)) AS new_units
FROM placed
GROUP BY month_start, ROLLUP (category, subcategory)
