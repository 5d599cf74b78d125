-- uses: fleet_reports, fleet_segments
SELECT vehicle_id,
       sum(CASE WHEN increment >= 0 AND seconds > 0 THEN increment END)
       / sum(CASE WHEN increment >= 0 AND seconds > 0 THEN seconds END) AS avg_speed_mps
FROM fleet_segments GROUP BY vehicle_id
