-- uses: order_events
SELECT id, customer_id, order_total_usd, make, model, delivery_city, delivery_company, delivery_address,
       CREATE_TS, UPDATE_TS, "offset", order_total_usd::DOUBLE AS row_mean
FROM order_events
