WITH RECURSIVE trips AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY pickup_ts, dropoff_ts) AS id FROM clean WHERE seconds IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM trips a JOIN trips b USING (fleet, passenger_count, trip_distance)
    WHERE a.id <> b.id
        AND abs(epoch_us(a.pickup_ts) - epoch_us(b.pickup_ts)) <= 60000000
        AND abs(epoch_us(a.dropoff_ts) - epoch_us(b.dropoff_ts)) <= 60000000
),
reach AS (
    SELECT id, other FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
),
members AS (SELECT id, min(other) AS cluster FROM reach GROUP BY id)
SELECT fleet, min(t.pickup_ts) AS pickup_ts, arg_min(t.dropoff_ts, id) AS dropoff_ts, passenger_count, trip_distance,
    max(t.pickup_ts) AS last_pickup_ts, count(*) AS trip_count, trip_distance * (trip_count - 1) AS excess_miles
FROM trips t JOIN members USING (id) GROUP BY cluster, fleet, passenger_count, trip_distance
