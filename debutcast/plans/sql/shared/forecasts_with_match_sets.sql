-- Each matched product with its sorted matches and, if it has a forecast, the units of its six months.
WITH ${nearest_by_embedding},
${described_matches},
${blend}
SELECT *
FROM (SELECT query_product_id AS new_product_id, list_sort(list(matched_product_id)) AS ids FROM found GROUP BY ALL)
LEFT JOIN (
    SELECT new_product_id, list(monthly_units_p50 ORDER BY normalized_month) AS units FROM analog_forecasts GROUP BY ALL
) USING (new_product_id)
