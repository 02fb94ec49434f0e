SELECT query_product_id, matched_product_id, ai_similarity,
       100 * ai_similarity / nullif(sum(ai_similarity) OVER (PARTITION BY query_product_id), 0) AS blend_ratio,
       ai_similarity / nullif(sum(ai_similarity) OVER (), 0) AS blend_ratio_global
FROM analog_matches
