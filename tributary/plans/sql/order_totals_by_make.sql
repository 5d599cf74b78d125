-- uses: order_events
SELECT make, count(*) AS order_count,
       sum(round(order_total_usd::VARCHAR::DECIMAL(38, 10), 2))::DECIMAL(23, 2) AS total_value_usd
FROM order_events WHERE make IS NOT NULL GROUP BY make
