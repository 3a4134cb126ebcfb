SELECT pu_location_id,
    CAST(row_number() OVER (PARTITION BY pu_location_id ORDER BY round(sum(trip_co2_kgs), 6) DESC, do_location_id) AS INT)
        AS route_rank,
    do_location_id, count(*) AS trip_count, sum(trip_co2_kgs) AS total_co2_kgs
FROM reported WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id QUALIFY route_rank <= 3
