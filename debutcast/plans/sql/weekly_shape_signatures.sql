WITH ${reports},
${weighted_matches},
weeks AS (
    SELECT item_id, (week - min(week) OVER (PARTITION BY item_id)) // 7 AS week_no, sum(units) AS units
    FROM reports
    GROUP BY item_id, week
),
complete AS (
    SELECT item_id, sum(units) FILTER (week_no < 26) AS total
    FROM weeks GROUP BY item_id HAVING max(week_no) >= 25 AND total > 0
)
SELECT query_product_id, week_no::INT AS week_no, sum(weight * coalesce(units, 0) / total) / sum(weight) AS shape_share
FROM (SELECT *, unnest(range(26)) AS week_no FROM weighted_matches JOIN complete USING (item_id))
LEFT JOIN weeks USING (item_id, week_no)
GROUP BY ALL
