-- uses: purchase_lines
SELECT product_group, count(*) AS lines, count(*) FILTER (WHERE add_supplements) AS with_supplement,
       (count(*) FILTER (WHERE add_supplements))::DOUBLE / count(*) AS share
FROM (SELECT CASE WHEN starts_with(product_id, 'SF') OR starts_with(product_id, 'SC') THEN 1 ELSE 2 END AS product_group,
             add_supplements
      FROM purchase_lines WHERE product_id IS NOT NULL)
GROUP BY product_group
