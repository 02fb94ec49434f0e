WITH ${checked_records}
SELECT fields[1] AS item_id, fields[2] AS title, try_cast(fields[3] AS DATE) AS month_start,
       try_cast(fields[4] AS BIGINT) AS units_actual_month, try_cast(fields[5] AS BIGINT) AS promo_weeks,
       try_cast(fields[6] AS BIGINT) AS oos_weeks
FROM checked_records
WHERE feed = 'monthly_actuals' AND reason IS NULL
