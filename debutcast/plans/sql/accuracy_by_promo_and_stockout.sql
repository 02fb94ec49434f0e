WITH ${monthly_pairs}
SELECT age AS months_since_launch, (promo_weeks > 0) IS TRUE AS had_promo, (oos_weeks > 0) IS TRUE AS had_stockout,
       count(*) AS pair_count, sum(abs(f - a)) / nullif(sum(abs(a)), 0) AS wape, sum(f - a) / nullif(sum(a), 0) AS bias
FROM monthly_pairs
WHERE item_type = 'HIST'
GROUP BY ALL
