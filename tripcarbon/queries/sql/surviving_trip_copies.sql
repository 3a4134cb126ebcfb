SELECT pickup_ts, dropoff_ts, passenger_count, trip_distance, count(*) AS copies,
    CAST(count(DISTINCT fleet) AS INT) AS fleet_count,
    min(source_year) AS first_source_year, max(source_year) AS last_source_year,
    trip_distance * (copies - 1) AS excess_miles
FROM clean WHERE seconds IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING copies > 1
