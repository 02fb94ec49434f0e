WITH ${weighted_matches},
shares AS (SELECT item_id, weight / sum(weight) OVER (PARTITION BY query_product_id) AS share FROM weighted_matches)
SELECT item_id AS matched_product_id, title, count(*) AS product_count, sum(share) AS total_weight,
       rank() OVER (ORDER BY count(*) DESC) AS reuse_rank
FROM shares LEFT JOIN product_catalog ON product_id = item_id
GROUP BY item_id, title
