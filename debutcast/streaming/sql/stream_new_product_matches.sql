WITH ${vectors}
SELECT *, 100 * match_score / sum(match_score) OVER (PARTITION BY query_product_id) AS blend_ratio
FROM (
    SELECT new_product_id AS query_product_id, product_id AS matched_product_id,
           list_cosine_similarity(q.vector, c.vector) AS match_score
    FROM queries q JOIN candidates c USING (category, subcategory)
    WHERE match_score > 0
    QUALIFY row_number() OVER (PARTITION BY new_product_id ORDER BY match_score DESC, product_id) <= 3
)
