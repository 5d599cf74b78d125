-- Order events: ORDERS creates, snapshot reads and updates, one per change address, as flat rows.
SELECT after.id AS id, after.customer_id AS customer_id, after.order_total_usd AS order_total_usd,
       after.make AS make, after.model AS model, after.delivery_city AS delivery_city,
       after.delivery_company AS delivery_company, after.delivery_address AS delivery_address,
       after.CREATE_TS AS CREATE_TS, after.UPDATE_TS AS UPDATE_TS,
       partition, "offset", "timestamp", source_table
FROM (SELECT DISTINCT ON (partition, "offset") * FROM order_changes)
WHERE source_table = 'ORDERS' AND op IN ('c', 'r', 'u')
