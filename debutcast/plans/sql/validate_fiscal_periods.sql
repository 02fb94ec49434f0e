WITH ${fiscal_periods}
SELECT DISTINCT item_id, period_start, fiscal_period, period_number AS expected_period, first_day AS calendar_start,
       fiscal_period IS DISTINCT FROM period_number AS wrong_period,
       if(period_start = min(period_start) OVER (PARTITION BY item_id),
           isodow(period_start) != 1, period_start != first_day)
           AS wrong_start
FROM period_actuals JOIN fiscal_periods ON period_start BETWEEN first_day AND last_day
QUALIFY wrong_period OR wrong_start
