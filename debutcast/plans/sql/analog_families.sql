WITH RECURSIVE links AS (
    SELECT query_product_id AS here, matched_product_id AS there FROM analog_matches WHERE ai_similarity >= 0.75
),
both_ways AS (SELECT here, there FROM links UNION SELECT there, here FROM links),
reachable(product_id, relative) AS (
    SELECT here, here FROM both_ways
    UNION
    SELECT product_id, there FROM reachable JOIN both_ways ON here = relative
)
SELECT product_id, min(relative) AS family_id, count(*) AS family_size,
       count(*) FILTER (relative IN (SELECT here FROM links)) AS new_product_count
FROM reachable
GROUP BY product_id
