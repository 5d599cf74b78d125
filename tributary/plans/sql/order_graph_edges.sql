-- uses: order_events
SELECT DISTINCT 'LIVES_IN' AS edge_type, customer_id, delivery_address AS address, delivery_city AS city,
       delivery_company AS company, NULL::VARCHAR AS make, NULL::VARCHAR AS model, NULL::BIGINT AS order_id,
       NULL::DOUBLE AS order_total_usd
FROM order_events
WHERE customer_id IS NOT NULL AND delivery_address IS NOT NULL AND delivery_city IS NOT NULL AND delivery_company IS NOT NULL
UNION
SELECT DISTINCT 'BOUGHT', customer_id, delivery_address, delivery_city, delivery_company, make, model, id, order_total_usd
FROM order_events
WHERE customer_id IS NOT NULL AND delivery_address IS NOT NULL AND delivery_city IS NOT NULL AND delivery_company IS NOT NULL
  AND make IS NOT NULL AND model IS NOT NULL
