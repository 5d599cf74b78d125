-- uses: order_events
SELECT id, make, model, CREATE_TS AS create_ts, "offset" FROM order_events WHERE make = 'Ford'
