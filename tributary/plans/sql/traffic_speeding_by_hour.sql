SELECT equipment_id, to_timestamp(floor(epoch(recorded_at) / 3600) * 3600) AS hour_start, count(*) AS vehicles,
       count(excess) AS measured, count(*) FILTER (excess > 0) AS speeding,
       count(*) FILTER (excess > 0) / nullif(count(excess), 0)::DOUBLE AS speeding_share, max(excess) FILTER (excess > 0) AS max_excess
FROM (
    SELECT *, CASE WHEN regexp_full_match(measured_speed, '\s*[0-9]{1,6}\s*') AND regexp_full_match(speed_limit, '\s*[0-9]{1,6}\s*')
                   THEN try_cast(trim(measured_speed, E' \t\n\r') AS INTEGER) - try_cast(trim(speed_limit, E' \t\n\r') AS INTEGER) END AS excess
    FROM (SELECT DISTINCT * FROM traffic_counts)
)
GROUP BY 1, 2
