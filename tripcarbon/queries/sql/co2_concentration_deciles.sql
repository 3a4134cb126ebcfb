WITH tenths AS (
    SELECT vehicle_type, trip_co2_kgs,
        CAST(10 * (row_number() OVER (PARTITION BY vehicle_type ORDER BY trip_co2_kgs) - 1)
            // count(*) OVER (PARTITION BY vehicle_type) + 1 AS INT) AS decile
    FROM reported
)
SELECT vehicle_type, decile, count(*) AS trip_count, min(trip_co2_kgs) AS min_co2_kgs,
    max(trip_co2_kgs) AS max_co2_kgs, sum(trip_co2_kgs) AS total_co2_kgs,
    sum(trip_co2_kgs) / nullif(sum(sum(trip_co2_kgs)) OVER (PARTITION BY vehicle_type), 0) AS co2_share
FROM tenths GROUP BY vehicle_type, decile
