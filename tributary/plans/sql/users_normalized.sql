SELECT user_id, user_name, user_address, platform, signup_at, partition, "offset", "timestamp",
       upper(platform) AS platform_upper
FROM (SELECT DISTINCT ON (partition, "offset") * FROM signup_events)
