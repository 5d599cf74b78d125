SELECT order_id AS id, after.customer_id AS customer_id, after.order_total_usd AS order_total_usd,
       after.make AS make, after.model AS model, after.delivery_city AS delivery_city,
       after.delivery_company AS delivery_company, after.delivery_address AS delivery_address,
       after.CREATE_TS AS CREATE_TS, after.UPDATE_TS AS UPDATE_TS, "offset" AS last_offset
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC) AS rn
      FROM order_changes WHERE source_table = 'ORDERS')
WHERE rn = 1 AND op <> 'd' AND after IS NOT NULL
