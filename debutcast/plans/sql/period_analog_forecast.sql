WITH ${period_forecast}
SELECT * FROM period_forecast
