WITH ${vectors},
parts AS (
    SELECT like_cluster, position, avg(vector[position] / sqrt(list_dot_product(vector, vector))) AS part
    FROM candidates, range(1, 33) AS positions(position)
    WHERE like_cluster IS NOT NULL
    GROUP BY ALL
),
centres AS (SELECT like_cluster, list(part ORDER BY position) AS centre FROM parts GROUP BY ALL
    HAVING bool_or(part != 0))
SELECT new_product_id, like_cluster AS suggested_cluster, list_cosine_similarity(vector, centre) AS cluster_score,
       (like_cluster = intended_like_cluster) IS TRUE AS as_intended
FROM queries, centres
QUALIFY row_number() OVER (PARTITION BY new_product_id ORDER BY round(cluster_score, 9) DESC, like_cluster) = 1
