${term_counts},
query_terms AS (
    SELECT new_product_id, term, count(*) * idf AS raw
    FROM (SELECT new_product_id, unnest(regexp_extract_all(lower(description), '[a-z0-9]+')) AS term FROM new_products)
    JOIN rarity USING (term)
    WHERE idf > 0
    GROUP BY new_product_id, term, idf
),
query_weights AS (
    SELECT new_product_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY new_product_id)) AS weight
    FROM query_terms
),
scores AS (
    SELECT new_product_id, product_id, sum(q.weight * c.weight) AS match_score
    FROM query_weights q JOIN catalog_weights c USING (term)
    GROUP BY ALL
),
found AS (
    SELECT new_product_id AS query_product_id, product_id AS matched_product_id,
           (row_number() OVER (PARTITION BY new_product_id ORDER BY round(match_score, 9) DESC, product_id))::INT
               AS match_rank,
           match_score
    FROM scores
    QUALIFY match_rank <= 3
)
