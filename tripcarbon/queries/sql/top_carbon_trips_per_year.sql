SELECT vehicle_type, trip_year,
    CAST(row_number() OVER (PARTITION BY vehicle_type, trip_year ORDER BY place) AS INT) AS trip_rank,
    pickup_ts, dropoff_ts, trip_distance_mi, passenger_count, trip_co2_kgs
FROM ranked QUALIFY trip_rank <= 10
