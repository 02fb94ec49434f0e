WITH ${nearest_by_text},
${described_matches},
${blend}
SELECT * FROM analog_forecasts
