-- The errors of "pairs" (grouped_by, f, a), per group and in total.
errors AS (
    SELECT grouping(grouped_by) = 1 AS is_total, grouped_by, count(*) AS pair_count,
           sum(abs(f - a)) / nullif(sum(abs(a)), 0) AS wape, sum(f - a) / nullif(sum(a), 0) AS bias,
           avg(abs(f - a)) AS mae, sqrt(avg((f - a) ** 2)) AS rmse,
           avg(abs(f - a) / a) FILTER (a > 0) AS mape, avg(abs(f - a)) / 2 AS pinball_p50
    FROM pairs
    GROUP BY ROLLUP (grouped_by)
)
