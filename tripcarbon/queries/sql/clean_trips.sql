SELECT fleet, source_year, pickup_ts, dropoff_ts, passenger_count, trip_distance FROM clean
