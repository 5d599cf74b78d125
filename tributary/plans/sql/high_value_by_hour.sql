-- uses: order_events
SELECT strftime(timezone('Europe/London', ws), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch(timezone('Europe/London', ws)) - epoch(ws) > 0 THEN '+0100' ELSE '+0000' END
           AS window_start_ts,
       make, order_count, total_value_usd
FROM (SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS ws, make, count(*) AS order_count,
             sum(order_total_usd) AS total_value_usd
      FROM order_events WHERE make IS NOT NULL AND order_total_usd > 100000 GROUP BY 1, make)
