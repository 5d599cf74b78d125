-- uses: purchase_lines
SELECT product_id, format('{:,.2f}', total_sales) AS sales, format('{:,d}', line_count) AS quantity
FROM (SELECT product_id, sum(total_purchase) AS total_sales, count(quantity) AS line_count
      FROM purchase_lines GROUP BY product_id)
ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS LAST
LIMIT 25
