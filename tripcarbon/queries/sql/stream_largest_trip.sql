SELECT vehicle_type, trip_year, month_of_year, pickup_ts, dropoff_ts, trip_distance_mi, passenger_count, trip_co2_kgs
FROM ranked QUALIFY place = min(place) OVER (PARTITION BY vehicle_type, trip_year, month_of_year)
