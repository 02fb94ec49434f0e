WITH numbers AS (
    SELECT category, units_actual_6m_target AS label,
           COLUMNS(* EXCLUDE (item_id, brand, category, subcategory, gender, season, fit, price_tier,
                              units_actual_6m_target))::DOUBLE
    FROM scale_features
    WHERE units_actual_6m_target IS NOT NULL
)
SELECT category, feature, count(value) AS item_count, avg(value) AS feature_mean,
       if(count(DISTINCT value) > 1 AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1, corr(value, label), NULL)
           AS correlation
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (category, label))))
GROUP BY category, feature
