weighted_matches AS (
    SELECT DISTINCT query_product_id, matched_product_id AS item_id, ai_similarity AS weight
    FROM analog_matches
    WHERE ai_similarity > 0
)
