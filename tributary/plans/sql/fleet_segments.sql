-- uses: fleet_reports
SELECT *,
       CASE WHEN inferred_trip_id IS NOT NULL AND distance_along_trip IS NOT NULL THEN
         distance_along_trip - lag(distance_along_trip) OVER w END AS increment,
       CASE WHEN inferred_trip_id IS NOT NULL AND distance_along_trip IS NOT NULL THEN
         (epoch_us(time_received) - epoch_us(lag(time_received) OVER w)) / 1e6 END AS seconds
FROM fleet_reports
WINDOW w AS (PARTITION BY vehicle_id, inferred_trip_id, (inferred_trip_id IS NOT NULL AND distance_along_trip IS NOT NULL)
             ORDER BY time_received, distance_along_trip)
