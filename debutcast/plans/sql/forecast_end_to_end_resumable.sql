WITH ${nearest_by_embedding},
${described_matches},
${blend}
SELECT * FROM analog_forecasts
