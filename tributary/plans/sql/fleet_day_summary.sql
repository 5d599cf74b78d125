-- uses: fleet_reports, fleet_segments
SELECT report_date, count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT next_scheduled_stop_id) AS stops,
       coalesce(sum(CASE WHEN increment >= 0 THEN increment END), 0.0) AS distance_m,
       sum(CASE WHEN increment >= 0 AND seconds > 0 THEN increment END)
       / sum(CASE WHEN increment >= 0 AND seconds > 0 THEN seconds END) AS avg_speed_mps
FROM fleet_segments GROUP BY report_date
