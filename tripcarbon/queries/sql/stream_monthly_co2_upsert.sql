SELECT vehicle_type, trip_year, month_of_year, count(*) AS trip_count, sum(trip_co2_kgs) AS total_co2_kgs
FROM reported GROUP BY ALL
