WITH judged AS (
    SELECT DISTINCT query_product_id, matched_product_id, coalesce(ai_similarity, 0) AS weight,
           item_id IS NOT NULL AS has_features,
           sold_id IS NOT NULL AS has_actuals,
           (has_actuals AND launch_abs_week IS NOT NULL AND units_actual_6m_target > 0) IS TRUE AS usable
    FROM analog_matches
    LEFT JOIN scale_features ON item_id = matched_product_id
    LEFT JOIN (SELECT DISTINCT item_id AS sold_id FROM monthly_actuals) ON sold_id = matched_product_id
)
SELECT new_product_id, count(matched_product_id) AS match_count,
       count(*) FILTER (NOT has_features) AS without_features, count(*) FILTER (NOT has_actuals) AS without_actuals,
       count(*) FILTER (usable) AS usable_matches,
       sum(if(usable, weight, 0)) / nullif(sum(weight), 0) AS usable_weight_share
FROM new_products LEFT JOIN judged ON query_product_id = new_product_id
GROUP BY new_product_id
