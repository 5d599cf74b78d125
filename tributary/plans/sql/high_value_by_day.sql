-- uses: order_events
SELECT strftime(make_timestamp(((floor(epoch("timestamp") / 86400) * 86400) * 1000000)::BIGINT), '%Y-%m-%dT%H:%M:%S') || '+0000'
           AS window_start_ts,
       make, count(*) AS order_count, sum(order_total_usd) AS total_value_usd
FROM order_events WHERE make IS NOT NULL AND order_total_usd > 100000 GROUP BY 1, make
