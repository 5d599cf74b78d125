-- uses: purchase_lines
SELECT l.partition, l."offset", l.product_id, l.total_purchase, t.product_lines, t.product_sales
FROM purchase_lines l
JOIN (SELECT product_id, count(quantity) AS product_lines, sum(total_purchase) AS product_sales
      FROM purchase_lines GROUP BY product_id) t
  ON l.product_id IS NOT DISTINCT FROM t.product_id
