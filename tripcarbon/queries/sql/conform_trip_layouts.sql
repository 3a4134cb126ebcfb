SELECT fleet || '_taxi' AS taxi_color, source_year, pickup_ts, dropoff_ts,
    trip_distance AS trip_distance_mi, riders AS passenger_count
FROM raw_trips
