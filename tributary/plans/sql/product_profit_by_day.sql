-- uses: purchase_lines
SELECT sale_date, s.product_id, lines, units, sales, (units * unit_cost)::DECIMAL(22, 2) AS cost,
       (sales - units * unit_cost)::DECIMAL(22, 2) AS profit
FROM (
    SELECT transaction_time::DATE AS sale_date, product_id, count(*) AS lines, sum(quantity)::BIGINT AS units,
           sum(total_purchase)::DECIMAL(22, 2) AS sales
    FROM purchase_lines WHERE transaction_time IS NOT NULL GROUP BY 1, 2
) s
LEFT JOIN (
    SELECT product_id, max(round(try_cast(trim(cogs, E' \t\n\r') AS DECIMAL(38, 10)), 2)::DECIMAL(10, 2)) AS unit_cost
    FROM product_rows GROUP BY 1
) c ON s.product_id = c.product_id
