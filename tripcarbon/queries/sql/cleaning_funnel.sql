WITH trips AS (
    SELECT fleet, source_year, pickup_ts, dropoff_ts, riders, trip_distance, riders_ok, miles_ok, seconds_ok,
        count(*) AS copies
    FROM raw_trips GROUP BY ALL
)
SELECT fleet, source_year, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS after_dedupe,
    count(*) FILTER (riders_ok) AS after_passengers,
    count(*) FILTER (riders_ok AND (trip_distance > 0 OR isnan(trip_distance))) AS after_zero_miles,
    count(*) FILTER (riders_ok AND miles_ok) AS after_long_miles,
    count(*) FILTER (riders_ok AND miles_ok AND seconds_ok) AS after_duration
FROM trips GROUP BY ALL
