-- uses: purchase_lines
SELECT product_id, format('{:,.2f}', total_sales) AS sales, format('{:,d}', line_count) AS drinks, ws AS start,
       ws + INTERVAL 10 MINUTE AS "end"
FROM (SELECT product_id, ws, sum(total_purchase) AS total_sales, count(quantity) AS line_count
      FROM (SELECT product_id, total_purchase, quantity,
                   make_timestamp(((floor(epoch(transaction_time) / 300) * 300 - 300 * k) * 1000000)::BIGINT) AS ws
            FROM (SELECT *, unnest(range(2)) AS k FROM purchase_lines WHERE transaction_time IS NOT NULL))
      GROUP BY product_id, ws)
ORDER BY start DESC, total_sales DESC NULLS LAST, product_id ASC NULLS LAST
