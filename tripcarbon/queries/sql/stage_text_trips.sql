SELECT line_id, vehicle_type, pickup_ts, dropoff_ts, trip_distance_mi, passenger_count FROM typed_lines
