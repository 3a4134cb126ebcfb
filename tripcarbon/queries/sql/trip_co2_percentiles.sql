SELECT vehicle_type, trip_year, count(*) AS trip_count, quantile_cont(trip_co2_kgs, 0.5) AS p50_kgs,
    quantile_cont(trip_co2_kgs, 0.9) AS p90_kgs, quantile_cont(trip_co2_kgs, 0.99) AS p99_kgs,
    quantile_cont(avg_mph, 0.5) AS median_mph
FROM reported GROUP BY ALL
