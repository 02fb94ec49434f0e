WITH shapes AS (${weekly_shape_signatures}),
scales AS (${analog_weighted_scale}),
${fiscal_periods},
launch_weeks AS (
    SELECT new_product_id, week_no, date_trunc('week', planned_launch_date)::DATE + 7 * week_no AS week_start,
           shape_share * scale_units AS weekly_units_p50
    FROM new_products JOIN scales USING (new_product_id) JOIN shapes ON query_product_id = new_product_id
    WHERE scale_units IS NOT NULL
)
SELECT new_product_id, week_no, week_start, date_trunc('month', week_start)::DATE AS month_start,
       period_number AS fiscal_period, greatest(first_day, week_start - 7 * week_no) AS period_start, weekly_units_p50
FROM launch_weeks JOIN fiscal_periods ON week_start BETWEEN first_day AND last_day
