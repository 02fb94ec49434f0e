WITH ${reports}
SELECT item_id, date_trunc('month', week)::DATE AS month_start, count(*) AS report_count,
       sum(units)::BIGINT AS net_units,
       max(received_at) AS last_received_at
FROM reports
GROUP BY ALL
