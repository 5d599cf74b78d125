-- uses: order_events, orders_localized
SELECT id, total_orders, total_usd, avg_usd_x100,
       total_orders * 100.0 / sum(total_orders) OVER () AS total_orders_percent,
       total_usd * 100.0 / sum(total_usd) OVER () AS total_usd_percent,
       percentual_toyota, percentual_honda, percentual_ford
FROM (SELECT strftime(date, '%Y-%m') AS id, count(*) AS total_orders, sum(valor_total_usd) AS total_usd,
             avg(valor_total_usd) * 100 AS avg_usd_x100,
             avg(CASE WHEN fabricante = 'Toyota' THEN 1.0 ELSE 0.0 END)::DOUBLE AS percentual_toyota,
             avg(CASE WHEN fabricante = 'Honda' THEN 1.0 ELSE 0.0 END)::DOUBLE AS percentual_honda,
             avg(CASE WHEN fabricante = 'Ford Motor Company' THEN 1.0 ELSE 0.0 END)::DOUBLE AS percentual_ford
      FROM orders_localized WHERE date IS NOT NULL GROUP BY 1)
