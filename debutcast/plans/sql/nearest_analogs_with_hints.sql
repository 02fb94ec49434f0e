WITH ${hints},
${vectors},
known_hints AS (
    SELECT DISTINCT new_product_id, hint_kind, hint_key, lower(hint_value) AS hint_value
    FROM hints
    WHERE hint_key IN ('category', 'subcategory', 'brand', 'gender', 'season', 'fit', 'price_tier')
),
tested AS (
    SELECT new_product_id, product_id, list_cosine_similarity(q.vector, c.vector) AS match_score, hint_kind,
           (hint_value = lower(trim(CASE hint_key
               WHEN 'category' THEN c.category WHEN 'subcategory' THEN c.subcategory WHEN 'brand' THEN c.brand
               WHEN 'gender' THEN c.gender WHEN 'season' THEN c.season WHEN 'fit' THEN c.fit ELSE c.price_tier
           END, ' '))) IS TRUE AS met
    FROM queries q LEFT JOIN known_hints USING (new_product_id), candidates c
),
allowed AS (
    SELECT new_product_id, product_id, match_score, (count(*) FILTER (hint_kind = 'soft' AND met))::INT AS soft_hits
    FROM tested
    GROUP BY ALL
    HAVING count(*) FILTER (hint_kind = 'hard' AND NOT met) = 0
)
SELECT new_product_id AS query_product_id, product_id AS matched_product_id,
       (row_number() OVER (PARTITION BY new_product_id ORDER BY match_score + 0.05 * soft_hits DESC, product_id))::INT
           AS match_rank,
       match_score, soft_hits
FROM allowed
QUALIFY match_rank <= 3
