SELECT vehicle_type, month_of_year, strftime(pickup_ts, '%b') AS month_label, count(*) AS trip_count,
    sum(trip_co2_kgs) AS total_co2_kgs, avg(trip_co2_kgs) AS mean_co2_kgs
FROM reported GROUP BY ALL
