SELECT *, date_trunc('hour', time_received AT TIME ZONE 'UTC') AS report_hour, (time_received AT TIME ZONE 'UTC')::DATE AS report_date
FROM (SELECT DISTINCT * FROM bus_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
