SELECT fleet, CAST(pickup_ts AS DATE) AS pickup_date, count(*) FILTER (lag_months IN (0, 1)) AS on_time_rows,
    count(*) FILTER (lag_months > 1) AS late_rows, count(*) FILTER (lag_months < 0) AS future_rows,
    coalesce(sum(trip_distance) FILTER (lag_months IN (0, 1) AND miles_ok), 0) AS on_time_miles
FROM raw_trips WHERE pickup_ts IS NOT NULL GROUP BY ALL
