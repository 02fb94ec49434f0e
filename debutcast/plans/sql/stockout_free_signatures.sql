WITH ${signatures},
clean AS (
    SELECT query_product_id, age AS normalized_month, count(*) AS analogs,
           sum(weight * units / total) / sum(weight) AS share
    FROM analog_months
    WHERE (oos_weeks > 0) IS NOT TRUE
    GROUP BY ALL
)
SELECT query_product_id, normalized_month, coalesce(analogs, 0) AS clean_analogs,
       coalesce(share, signatures.shape_share) AS raw_share,
       raw_share / nullif(sum(raw_share) OVER (PARTITION BY query_product_id), 0) AS shape_share
FROM signatures LEFT JOIN clean USING (query_product_id, normalized_month)
