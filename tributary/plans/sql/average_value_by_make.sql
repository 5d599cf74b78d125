-- uses: order_events
SELECT make, avg(order_total_usd) AS usd_rate FROM order_events WHERE make IS NOT NULL GROUP BY make
