WITH reissued AS (
    SELECT fleet, source_year, pickup_datetime AS pickup_ts, dropoff_datetime AS dropoff_ts,
        TRY_CAST(round_even(passenger_count, 0) AS INT) AS riders, trip_distance
    FROM reissued_trips JOIN winning_reissues USING (file_id)
),
earlier AS (SELECT fleet, source_year, pickup_ts, dropoff_ts, passenger_count AS riders, trip_distance FROM clean),
later AS (
    SELECT fleet, source_year, pickup_ts, dropoff_ts, riders, trip_distance
    FROM raw_trips ANTI JOIN winning_reissues USING (fleet, source_year, source_month)
    WHERE riders_ok AND miles_ok AND seconds_ok
    UNION
    SELECT * FROM reissued
    WHERE riders > 0 AND isfinite(trip_distance) AND trip_distance > 0 AND trip_distance <= 100
        AND coalesce(
            date_diff('second', date_trunc('second', pickup_ts), date_trunc('second', dropoff_ts)) BETWEEN 1 AND 86400,
            true
        )
),
changed AS (
    SELECT *, true AS is_added FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, false FROM (FROM earlier EXCEPT FROM later)
)
SELECT vehicle_type, year(pickup_ts) AS trip_year, month(pickup_ts) AS month_of_year,
    count(*) FILTER (is_added) AS trips_added, count(*) FILTER (NOT is_added) AS trips_removed,
    coalesce(sum(trip_distance * (co2_grams_per_mile / 1000)) FILTER (is_added), 0) AS co2_added_kgs,
    coalesce(sum(trip_distance * (co2_grams_per_mile / 1000)) FILTER (NOT is_added), 0) AS co2_removed_kgs
FROM changed JOIN factors ON vehicle_type = fleet || '_taxi'
WHERE year(pickup_ts) BETWEEN 2015 AND 2024 AND co2_grams_per_mile IS NOT NULL
GROUP BY ALL
