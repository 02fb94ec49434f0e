WITH ${fiscal_periods},
used AS (
    SELECT min(year_start) AS first_year, max(year_start) AS last_year
    FROM (SELECT period_start FROM period_actuals UNION SELECT period_start FROM period_forecasts)
    JOIN fiscal_periods ON period_start BETWEEN first_day AND last_day
)
SELECT first_day + 7 * week::INT AS week_start, fiscal_year, period_number AS fiscal_period,
       ((week_start - year_start) // 7 + 1)::INT AS fiscal_week, first_day AS period_start, weeks AS weeks_in_period,
       date_trunc('month', week_start)::DATE AS month_start
FROM (SELECT *, unnest(range(weeks)) AS week FROM fiscal_periods
    JOIN used ON year_start BETWEEN first_year AND last_year)
