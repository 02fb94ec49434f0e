WITH ${edited_catalog},
earlier_actuals AS (SELECT * FROM monthly_actuals WHERE loaded_at < TIMESTAMP '2026-03-01'),
before AS (WITH monthly_actuals AS (FROM earlier_actuals) FROM (${forecasts_with_match_sets})),
after AS (WITH product_catalog AS (FROM edited_catalog) FROM (${forecasts_with_match_sets}))
SELECT new_product_id, age::INT AS normalized_month, before.units[age + 1] AS previous_units_p50,
       after.units[age + 1] AS monthly_units_p50, before.ids IS DISTINCT FROM after.ids AS matches_changed
FROM before FULL JOIN after USING (new_product_id), range(6) AS ages(age)
WHERE before.units IS NOT NULL OR after.units IS NOT NULL
