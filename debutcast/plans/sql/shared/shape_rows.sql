${current_actuals},
ratios AS (
    SELECT *, 100 * ai_similarity / nullif(sum(ai_similarity) OVER (PARTITION BY query_product_id), 0) AS blend_ratio
    FROM analog_matches
),
shape_rows AS (
    SELECT query_product_id, item_id, month(month_start)::INT AS launch_month, title, units_actual_month,
           promo_weeks, launch_abs_week, units_actual_6m_target, blend_ratio,
           month(DATE '2024-01-01' + 7 * (launch_abs_week - 1))::INT AS min_launch_month,
           launch_month - min_launch_month + if(min_launch_month - launch_month > 6, 12, 0) AS normalized_month,
           units_actual_month / nullif(units_actual_6m_target, 0) AS percent_of_6m_target,
           percent_of_6m_target * blend_ratio / 100 AS weighted_pct
    FROM current_actuals JOIN scale_features USING (item_id) JOIN ratios ON matched_product_id = item_id
)
