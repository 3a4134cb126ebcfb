SELECT fleet, source_year, source_month, pickup_ts, dropoff_ts, passenger_count, trip_distance,
    CASE WHEN NOT riders_ok THEN 'no_passengers'
        WHEN coalesce(trip_distance, 0) <= 0 THEN 'no_distance'
        WHEN NOT miles_ok THEN 'over_100_miles'
        ELSE 'bad_duration' END AS reason,
    3 - CAST(riders_ok AS INT) - CAST(miles_ok AS INT) - CAST(seconds_ok AS INT) AS rules_broken
FROM raw_trips WHERE rules_broken > 0
