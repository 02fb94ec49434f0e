WITH ${checked_records}
SELECT table_name,
       count(record_id) FILTER (reason IS NULL) AS rows_loaded,
       count(reason) AS rows_rejected,
       count(DISTINCT fields[1]) FILTER (reason IS NULL) AS distinct_ids,
       coalesce(sum(CASE feed WHEN 'product_catalog' THEN length(fields[15])
                              WHEN 'monthly_actuals' THEN try_cast(fields[4] AS BIGINT)
                              ELSE try_cast(fields[23] AS BIGINT) END) FILTER (reason IS NULL), 0)::BIGINT
                                  AS control_total
FROM (VALUES ('product_catalog'), ('monthly_actuals'), ('scale_features')) AS targets(table_name)
LEFT JOIN checked_records ON feed = table_name
GROUP BY table_name
