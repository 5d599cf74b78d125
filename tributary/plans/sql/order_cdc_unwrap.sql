-- uses: order_events
SELECT id, customer_id, order_total_usd, make, model, delivery_city, delivery_company, delivery_address,
       CREATE_TS, UPDATE_TS, partition, "offset", "timestamp", 'mysql-debezium-demo.' || source_table AS topic
FROM order_events
