vectors AS (
    SELECT product_id, embedding::DOUBLE[] AS vector
    FROM product_embeddings
    WHERE len(embedding) = 32
      AND len(list_filter(embedding, lambda x: isfinite(x))) = 32
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
queries AS MATERIALIZED (SELECT n.*, vector FROM new_products n JOIN vectors ON product_id = new_product_id),
candidates AS MATERIALIZED (SELECT * FROM product_catalog JOIN vectors USING (product_id))
