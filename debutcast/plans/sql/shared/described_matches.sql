-- The rows of "found" with both texts and the Jaccard similarity of their tokens.
described_matches AS (
    SELECT * EXCLUDE (ours, theirs),
           coalesce(len(list_intersect(ours, theirs)) / nullif(len(list_distinct(ours || theirs)), 0), 0)
               AS ai_similarity
    FROM (
        SELECT query_product_id, matched_product_id, c.title, c.description, n.description AS query_description,
               match_score,
               regexp_extract_all(lower(n.description), '[a-z0-9]+') AS ours,
               regexp_extract_all(lower(c.description), '[a-z0-9]+') AS theirs
        FROM found
        JOIN new_products n ON new_product_id = query_product_id
        JOIN product_catalog c ON product_id = matched_product_id
    )
),
weighted_matches AS (
    SELECT query_product_id, matched_product_id AS item_id, ai_similarity AS weight
    FROM described_matches
    WHERE ai_similarity > 0
)
