WITH both_editions AS (
    SELECT fleet, source_year, source_month, pickup_ts, dropoff_ts, passenger_count, trip_distance, 'first' AS side
    FROM raw_trips JOIN winning_reissues USING (fleet, source_year, source_month)
    UNION ALL
    SELECT fleet, source_year, source_month, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, 'new'
    FROM reissued_trips JOIN winning_reissues USING (file_id)
)
SELECT fleet, source_year, source_month, pickup_ts, dropoff_ts,
    if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
    if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
    count(*) FILTER (side = 'first') AS copies_before, count(*) FILTER (side = 'new') AS copies_after
FROM both_editions GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING copies_before <> copies_after
