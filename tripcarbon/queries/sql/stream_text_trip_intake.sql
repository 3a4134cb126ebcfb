SELECT line_id,
    CASE WHEN vehicle_type IS NULL THEN 'unknown_fleet'
        WHEN bad_values > 0 THEN 'unreadable'
        WHEN coalesce(passenger_count, 0) <= 0 THEN 'no_passengers'
        WHEN coalesce(trip_distance_mi, 0) <= 0 THEN 'no_distance'
        WHEN trip_distance_mi > 100 THEN 'over_100_miles'
        WHEN date_diff('second', date_trunc('second', pickup_ts), date_trunc('second', dropoff_ts))
            NOT BETWEEN 1 AND 86400 THEN 'bad_duration'
        ELSE 'accepted' END AS outcome
FROM typed_lines
