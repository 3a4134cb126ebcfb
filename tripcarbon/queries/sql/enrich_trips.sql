SELECT pickup_ts, dropoff_ts, trip_distance_mi, passenger_count, trip_year, hour_of_day, day_of_week,
    week_of_year, month_of_year, avg_mph, trip_co2_kgs, vehicle_type
FROM enriched
