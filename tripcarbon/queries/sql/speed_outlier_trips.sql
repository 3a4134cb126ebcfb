WITH quartiles AS (
    SELECT fleet, hour_of_day, quantile_cont(avg_mph, 0.25) AS q1, quantile_cont(avg_mph, 0.75) AS q3
    FROM clean GROUP BY ALL
)
SELECT fleet, source_year, pickup_ts, dropoff_ts, passenger_count, trip_distance, avg_mph, q3 + 3 * (q3 - q1) AS fence_mph
FROM clean JOIN quartiles USING (fleet, hour_of_day) WHERE avg_mph > fence_mph
