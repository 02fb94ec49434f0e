WITH ${monthly_pairs}
SELECT item_id, count(*) AS months_tracked, sum(a)::BIGINT AS actual_units, sum(f) AS forecast_units,
       CASE WHEN actual_units > 1.25 * forecast_units THEN 'over'
            WHEN actual_units < 0.75 * forecast_units THEN 'under'
            ELSE 'on_plan' END AS tracking_status
FROM monthly_pairs
GROUP BY item_id
