SELECT vehicle_type, count(*) AS row_count, count(*) - count(avg_mph) AS null_speed_rows,
    count(*) - count(trip_co2_kgs) AS null_co2_rows, count(*) - count(pickup_ts) AS null_pickup_rows,
    count(*) FILTER (trip_year NOT BETWEEN 2015 AND 2024) AS out_of_range_rows,
    count(trip_co2_kgs) FILTER (trip_year BETWEEN 2015 AND 2024) AS reported_rows
FROM enriched GROUP BY ALL
