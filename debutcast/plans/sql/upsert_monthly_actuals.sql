WITH ${current_actuals}
SELECT * EXCLUDE (age) FROM current_actuals
