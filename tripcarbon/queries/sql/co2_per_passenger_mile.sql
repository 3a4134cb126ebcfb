SELECT vehicle_type, trip_year, sum(trip_co2_kgs) AS total_co2_kgs,
    sum(passenger_count * trip_distance) AS passenger_miles,
    1000 * total_co2_kgs / passenger_miles AS grams_per_passenger_mile,
    coalesce(sum(trip_co2_kgs) FILTER (passenger_count = 1), 0) AS solo_co2_kgs
FROM reported GROUP BY vehicle_type, trip_year
