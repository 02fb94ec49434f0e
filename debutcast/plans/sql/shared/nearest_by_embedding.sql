${vectors},
found AS (
    SELECT new_product_id AS query_product_id, product_id AS matched_product_id,
           list_cosine_similarity(q.vector, c.vector) AS match_score
    FROM queries q, candidates c
    QUALIFY row_number() OVER (PARTITION BY new_product_id ORDER BY match_score DESC, product_id) <= 3
)
