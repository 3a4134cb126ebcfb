SELECT vehicle_type, hour_of_day, count(*) AS trip_count, avg(trip_co2_kgs) AS mean_co2_kgs
FROM reported GROUP BY ALL
