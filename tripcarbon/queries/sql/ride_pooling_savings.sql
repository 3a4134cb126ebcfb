WITH queued AS (
    SELECT *, passenger_count = 1 AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL AND row_number() OVER (
        PARTITION BY vehicle_type, passenger_count, pu_location_id, do_location_id,
            time_bucket(INTERVAL 15 MINUTE, pickup_ts)
        ORDER BY trip_co2_kgs DESC
    ) % 2 = 0 AS rides_along
    FROM reported
)
SELECT vehicle_type, trip_year, count(*) AS trip_count, sum(trip_co2_kgs) AS total_co2_kgs,
    count(*) FILTER (rides_along) AS pair_count, coalesce(sum(trip_co2_kgs) FILTER (rides_along), 0) AS saved_co2_kgs
FROM queued GROUP BY ALL
