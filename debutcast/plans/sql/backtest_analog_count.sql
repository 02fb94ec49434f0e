WITH ${launch_months},
${vectors},
items AS (SELECT * FROM candidates JOIN launch_months ON item_id = product_id WHERE age = 0),
ranked AS (
    SELECT t.item_id, c.item_id AS analog_id,
           row_number() OVER (PARTITION BY t.item_id
               ORDER BY list_cosine_similarity(t.vector, c.vector) DESC, c.item_id)
               AS place
    FROM items t JOIN items c USING (category, subcategory)
    WHERE date_diff('month', c.month_start, t.month_start) >= 6
    QUALIFY count(*) OVER (PARTITION BY t.item_id) >= 5 AND place <= 5
),
counts AS (SELECT unnest(range(1, 6))::INT AS analog_count),
months AS (
    SELECT analog_count, own.item_id, own.age, own.units AS a, avg(analog.units) AS f
    FROM counts
    JOIN ranked ON place <= analog_count
    JOIN launch_months own USING (item_id)
    JOIN launch_months analog ON analog.item_id = analog_id AND analog.age = own.age
    GROUP BY ALL
)
SELECT analog_count, count(DISTINCT item_id) AS item_count, sum(abs(f - a)) / sum(abs(a)) AS wape,
       sum(f - a) / sum(a) AS bias
FROM counts LEFT JOIN months USING (analog_count)
GROUP BY analog_count
