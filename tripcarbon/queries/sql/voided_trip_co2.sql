WITH charges AS (
    SELECT fleet || '_taxi' AS vehicle_type, source_year, pickup_ts, dropoff_ts, riders, trip_distance,
        list_has_all(list(-fare_amount), list(fare_amount) FILTER (isfinite(fare_amount) AND fare_amount > 0))
            AS is_voided
    FROM raw_trips
    WHERE riders_ok AND miles_ok AND seconds_ok AND year(pickup_ts) BETWEEN 2015 AND 2024
    GROUP BY ALL
)
SELECT vehicle_type, year(pickup_ts) AS trip_year, count(*) AS trip_count, count(*) FILTER (is_voided) AS voided_trips,
    sum(trip_distance * (co2_grams_per_mile / 1000)) AS total_co2_kgs,
    coalesce(sum(trip_distance * (co2_grams_per_mile / 1000)) FILTER (is_voided), 0) AS voided_co2_kgs
FROM charges JOIN factors USING (vehicle_type)
WHERE co2_grams_per_mile IS NOT NULL
GROUP BY ALL
