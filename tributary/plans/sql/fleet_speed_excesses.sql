-- uses: fleet_reports, fleet_segments
SELECT vehicle_id, ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, count(*) AS excesses,
       max(speed) AS max_speed_mps
FROM (SELECT vehicle_id, to_timestamp(floor(epoch(time_received) / 300) * 300) AS ws, increment / seconds AS speed
      FROM fleet_segments WHERE increment >= 0 AND seconds > 0 AND increment / seconds > 20)
GROUP BY vehicle_id, ws
