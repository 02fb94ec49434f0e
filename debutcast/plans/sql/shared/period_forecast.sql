${weighted_matches},
${fiscal_periods},
periods AS (
    SELECT item_id, period_index - min(period_index) OVER (PARTITION BY item_id) AS period_no,
           sum(units_actual_period) AS units
    FROM (SELECT DISTINCT * FROM period_actuals) JOIN fiscal_periods ON period_start BETWEEN first_day AND last_day
    GROUP BY item_id, period_index
),
launch_periods AS (
    SELECT *, sum(units) OVER (PARTITION BY item_id) AS total
    FROM periods
    WHERE period_no < 6
    QUALIFY count(units) OVER (PARTITION BY item_id) = 6 AND total > 0
),
period_signatures AS (
    SELECT query_product_id AS new_product_id, period_no, sum(weight * units / total) / sum(weight) AS shape_share,
           sum(weight * total) / sum(weight) AS scale_units
    FROM weighted_matches JOIN launch_periods USING (item_id)
    GROUP BY ALL
),
period_forecast AS (
    SELECT new_product_id, period_no, later.period_number AS fiscal_period,
           if(period_no = 0, date_trunc('week', planned_launch_date)::DATE, later.first_day) AS period_start,
           shape_share, shape_share * scale_units AS period_units_p50
    FROM period_signatures
    JOIN new_products USING (new_product_id)
    JOIN fiscal_periods launch ON planned_launch_date BETWEEN launch.first_day AND launch.last_day
    JOIN fiscal_periods later ON later.period_index = launch.period_index + period_no
)
