SELECT vehicle_type, pu_location_id, borough, zone_name, count(*) AS trip_count, sum(trip_co2_kgs) AS total_co2_kgs,
    CAST(rank() OVER (PARTITION BY vehicle_type ORDER BY round(sum(trip_co2_kgs), 6) DESC) AS INT) AS zone_rank
FROM reported LEFT JOIN taxi_zones ON location_id = pu_location_id GROUP BY 1, 2, 3, 4
