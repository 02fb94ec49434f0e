WITH ${vectors},
pairs AS (
    SELECT DISTINCT query_product_id, matched_product_id, q.vector, list_cosine_similarity(q.vector, c.vector) AS cosine
    FROM analog_matches
    JOIN vectors q ON q.product_id = query_product_id
    JOIN candidates c ON c.product_id = matched_product_id
)
SELECT query_product_id, matched_product_id, cosine,
       1 + count(*) FILTER (list_cosine_similarity(p.vector, c.vector) - cosine > 1e-9) AS true_rank,
       true_rank <= 3 AS in_top_three
FROM pairs p, candidates c
GROUP BY query_product_id, matched_product_id, cosine
