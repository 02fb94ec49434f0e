${launch_months},
analog_months AS (SELECT * FROM weighted_matches JOIN launch_months USING (item_id)),
signatures AS (
    SELECT query_product_id, age AS normalized_month,
           sum(weight * units / total) / sum(weight) AS shape_share,
           min(units / total) AS min_share, max(units / total) AS max_share, count(*) AS analog_count,
           sum(weight * total) / sum(weight) AS scale_units
    FROM analog_months
    GROUP BY ALL
),
analog_forecasts AS (
    SELECT new_product_id, normalized_month,
           (date_trunc('month', planned_launch_date) + to_months(normalized_month))::DATE AS month_start,
           shape_share, scale_units, shape_share * scale_units AS monthly_units_p50
    FROM signatures JOIN new_products ON new_product_id = query_product_id
)
