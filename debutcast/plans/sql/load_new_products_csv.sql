WITH ${checked_records}
SELECT fields[1] AS new_product_id, fields[2] AS proposed_style_code, fields[3] AS intended_like_cluster,
       fields[4] AS brand, fields[5] AS title, fields[6] AS category, fields[7] AS subcategory, fields[8] AS gender,
       fields[9] AS season, fields[10] AS fit, fields[11] AS color, fields[12] AS material, fields[13] AS price_tier,
       try_cast(fields[14] AS DOUBLE) AS price_usd, fields[15] AS feature_1, fields[16] AS feature_2,
       fields[17] AS core_term_1, fields[18] AS core_term_2, fields[19] AS core_term_3, fields[20] AS description,
       fields[21] AS analog_constraint_hints, try_cast(fields[22] AS DATE) AS planned_launch_date
FROM checked_records
WHERE feed = 'new_products' AND reason IS NULL
