SELECT trip_year, coalesce(p.borough, 'Unknown') AS from_borough, coalesce(d.borough, 'Unknown') AS to_borough,
    count(*) AS trip_count, sum(trip_distance) AS total_miles, sum(trip_co2_kgs) AS total_co2_kgs
FROM reported
LEFT JOIN taxi_zones p ON p.location_id = pu_location_id
LEFT JOIN taxi_zones d ON d.location_id = do_location_id
GROUP BY ALL
