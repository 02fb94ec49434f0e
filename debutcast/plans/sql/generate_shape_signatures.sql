WITH ${shape_rows}
SELECT *, blended_pct_of_6m / nullif(sum(blended_pct_of_6m) OVER (PARTITION BY query_product_id), 0)
              AS blended_pct_of_6m_normalized
FROM (
    SELECT query_product_id, normalized_month, coalesce(sum(weighted_pct), 0) AS blended_pct_of_6m
    FROM shape_rows
    WHERE launch_abs_week IS NOT NULL
    GROUP BY ALL
)
