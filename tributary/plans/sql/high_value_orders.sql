-- uses: order_events
SELECT id, customer_id, order_total_usd, make, model, delivery_city, delivery_company, delivery_address,
       CREATE_TS, UPDATE_TS, upper(delivery_city) AS city, upper(delivery_company) AS company,
       order_total_usd AS value, "offset"
FROM order_events WHERE order_total_usd > 100000
