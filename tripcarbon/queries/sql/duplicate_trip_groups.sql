SELECT fleet, source_year, pickup_ts, dropoff_ts, riders AS passenger_count, trip_distance,
    count(*) AS copies, count(DISTINCT source_month) AS file_count
FROM raw_trips GROUP BY 1, 2, 3, 4, 5, 6 HAVING copies > 1
