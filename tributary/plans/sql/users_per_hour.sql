SELECT strftime(make_timestamp(((floor(epoch("timestamp") / 3600) * 3600) * 1000000)::BIGINT), '%Y-%m-%dT%H:%M:%S') || '+0000'
           AS window_start_ts,
       platform, count(*) AS users_amount
FROM (SELECT DISTINCT ON (partition, "offset") * FROM signup_events)
WHERE platform IS NOT NULL
GROUP BY 1, platform
