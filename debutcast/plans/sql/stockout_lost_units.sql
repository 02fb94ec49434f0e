WITH ${reports}
SELECT item_id, count(*) AS door_weeks, count(*) FILTER (out_of_stock) AS oos_door_weeks,
       sum(units)::BIGINT AS units_sold,
       sum(if(out_of_stock, 0, units))::BIGINT AS in_stock_units,
       sum(if(out_of_stock AND baseline > units, baseline - units, 0)) AS lost_units
FROM (SELECT *, avg(units) FILTER (NOT out_of_stock) OVER (PARTITION BY item_id, door_id) AS baseline FROM door_weeks)
GROUP BY item_id
