WITH trips AS (
    SELECT DISTINCT fleet, source_year, pickup_ts, dropoff_ts, riders, trip_distance, seconds
    FROM raw_trips WHERE riders_ok AND trip_distance > 0
),
mile_limits AS (SELECT fleet, unnest([25, 50, 100, 200]) AS max_miles FROM fleets),
limits AS (SELECT *, unnest([3600, 10800, 86400]) AS max_seconds FROM mile_limits)
SELECT l.fleet, max_miles, max_seconds, count(trip_distance) AS trip_count,
    coalesce(sum(trip_distance), 0) AS total_miles
FROM limits l LEFT JOIN trips t
    ON t.fleet = l.fleet AND trip_distance <= max_miles AND coalesce(seconds, 1) BETWEEN 1 AND max_seconds
GROUP BY ALL
