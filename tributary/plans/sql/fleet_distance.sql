-- uses: fleet_reports, fleet_segments
SELECT vehicle_id, coalesce(sum(CASE WHEN increment >= 0 THEN increment END), 0.0) AS distance_m
FROM fleet_segments GROUP BY vehicle_id
