WITH windowed AS (
    SELECT coalesce(borough, 'Unknown') AS borough, trip_distance,
        time_bucket(INTERVAL 6 HOUR, pickup_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM raw_trips LEFT JOIN taxi_zones ON location_id = pu_location_id
    WHERE year(pickup_ts) BETWEEN 2015 AND 2024 AND miles_ok
)
SELECT borough, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS row_count,
    sum(trip_distance) AS total_miles
FROM windowed GROUP BY ALL
