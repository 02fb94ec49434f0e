WITH ${current_actuals},
months AS (
    SELECT item_id, age, month(month_start) AS number, month(DATE '2024-01-01' + 7 * (launch_abs_week - 1)) AS planned
    FROM current_actuals LEFT JOIN scale_features USING (item_id)
),
placed AS (
    SELECT item_id, 'first_month' AS alignment, age AS place FROM months
    UNION
    SELECT item_id, 'calendar_minimum', number - min(number) OVER (PARTITION BY item_id) FROM months
    UNION
    SELECT item_id, 'launch_week', number - planned + if(planned - number > 6, 12, 0)
    FROM months WHERE planned IS NOT NULL
)
SELECT item_id, alignment, list(place::INT ORDER BY place) AS offsets,
       min(place) = 0 AND max(place) = count(*) - 1 AS is_sequential
FROM placed
GROUP BY item_id, alignment
