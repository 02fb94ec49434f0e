-- The last loaded figures of each item and month, with the months since its first one.
current_actuals AS (
    SELECT *, date_diff('month', min(month_start) OVER (PARTITION BY item_id), month_start)::INT AS age
    FROM (
        SELECT * FROM monthly_actuals
        QUALIFY row_number() OVER (PARTITION BY item_id, month_start ORDER BY loaded_at DESC) = 1
    )
)
