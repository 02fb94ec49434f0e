pieces AS (
    SELECT new_product_id, unnest(kept) AS piece, generate_subscripts(kept, 1)::INT AS hint_no
    FROM (
        SELECT *, list_filter(string_split(analog_constraint_hints, ';'), lambda p: trim(p, ' ') != '') AS kept
        FROM new_products
    )
),
sides AS (
    SELECT *, strpos(replace(piece, '~', '='), '=') AS cut, lower(trim(left(piece, cut - 1), ' ')) AS left_side,
           trim(substr(piece, cut + 1), ' ') AS right_side, cut > 0 AND left_side != '' AND right_side != '' AS readable
    FROM pieces
),
hints AS (
    SELECT new_product_id, hint_no,
           CASE WHEN NOT readable THEN 'invalid' WHEN piece[cut] = '=' THEN 'hard' ELSE 'soft' END AS hint_kind,
           if(readable, left_side, NULL) AS hint_key, if(readable, right_side, NULL) AS hint_value
    FROM sides
)
