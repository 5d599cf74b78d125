-- uses: order_events
SELECT ws AS window_start,
       strftime(timezone('Europe/Brussels', ws), '%H:%M:%S')
       || CASE WHEN epoch(timezone('Europe/Brussels', ws)) - epoch(ws) >= 7200 THEN '+0200' ELSE '+0100' END
           AS window_start_ts,
       make, order_count, total_value_usd
FROM (SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS ws, make, count(*) AS order_count,
             sum(round(order_total_usd::VARCHAR::DECIMAL(38, 10), 2))::DECIMAL(23, 2) AS total_value_usd
      FROM order_events WHERE make = 'Ford' GROUP BY 1, make)
