-- uses: order_events, orders_localized
SELECT fabricante, avg(valor_total_usd) AS usd_rate FROM orders_localized WHERE fabricante IS NOT NULL GROUP BY fabricante
