WITH ${fiscal_periods},
mondays AS (
    SELECT *, monthly_units_p50 / count(*) OVER (PARTITION BY item_id, month_start) AS units
    FROM (SELECT *, month_start + unnest(range(31))::INT AS day FROM (SELECT DISTINCT * FROM monthly_forecasts))
    WHERE monthly_units_p50 IS NOT NULL AND isodow(day) = 1 AND month(day) = month(month_start)
)
SELECT item_id, item_type, first_day AS period_start, period_number AS fiscal_period, count(*)::INT AS weeks_covered,
       sum(units) AS period_units_p50
FROM mondays JOIN fiscal_periods ON day BETWEEN first_day AND last_day
GROUP BY ALL
