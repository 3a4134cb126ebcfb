SELECT vehicle_type, CAST(ordinal + 1 AS INT) AS weekday_order, bucket AS weekday_label,
    count(*) FILTER (trip_year BETWEEN 2015 AND 2024) AS trip_count,
    avg(trip_co2_kgs) FILTER (trip_year BETWEEN 2015 AND 2024) AS mean_co2_kgs,
    count(*) AS all_trip_count, avg(trip_co2_kgs) AS all_mean_co2_kgs
FROM bucketed WHERE question = 'weekday' GROUP BY ALL
