-- Every data record with its unquoted fields and, if it cannot be loaded, the reason.
feed_columns AS (
    SELECT table_name AS feed, column_name, data_type, ordinal_position AS position,
           count(*) OVER (PARTITION BY table_name) AS width
    FROM information_schema.columns
    WHERE table_name IN ('product_catalog', 'monthly_actuals', 'scale_features', 'new_products')
      AND column_name != 'loaded_at'
),
split_records AS (
    SELECT *, regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') AS well_quoted,
           list_transform(
               regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
               lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           ) AS fields
    FROM csv_records
    WHERE record_no != 1 AND raw_text != ''
),
bad_values AS (
    SELECT record_id, arg_min(column_name, position) AS leftmost
    FROM (SELECT *, trim(fields[position], ' ') AS text FROM split_records JOIN feed_columns USING (feed))
    WHERE text IS NOT NULL AND CASE data_type
        WHEN 'INTEGER' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INTEGER) IS NOT NULL
        WHEN 'BIGINT' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                           AND isfinite(try_cast(text AS DOUBLE))
        WHEN 'DATE' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND year(try_cast(text AS DATE)) > 0
        ELSE true
    END IS NOT TRUE
    GROUP BY record_id
),
checked_records AS (
    SELECT *, CASE WHEN width IS NULL THEN 'unknown_feed'
                   WHEN NOT well_quoted OR len(fields) != width THEN 'malformed'
                   WHEN fields[1] IS NULL THEN 'missing_id'
                   WHEN leftmost IS NOT NULL THEN 'bad_value' END AS reason,
           if(reason = 'bad_value', leftmost, NULL) AS bad_column
    FROM split_records
    LEFT JOIN (SELECT DISTINCT feed, width FROM feed_columns) USING (feed)
    LEFT JOIN bad_values USING (record_id)
)
