catalog_terms AS (
    SELECT product_id, term, count(*) AS term_count
    FROM (SELECT product_id, unnest(regexp_extract_all(lower(description), '[a-z0-9]+')) AS term FROM product_catalog)
    GROUP BY ALL
),
rarity AS (
    SELECT term, ln(((SELECT count(DISTINCT product_id) FROM catalog_terms) + 1) / (count(*) + 1)) AS idf
    FROM catalog_terms
    GROUP BY term
),
catalog_weights AS (
    SELECT product_id, term, term_count,
           coalesce(term_count * idf / nullif(sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY product_id)), 0), 0)
               AS weight
    FROM catalog_terms JOIN rarity USING (term)
)
