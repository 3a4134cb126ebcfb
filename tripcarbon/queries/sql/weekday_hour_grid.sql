WITH hours AS (
    SELECT vehicle_type, unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR)) AS start
    FROM fleets
),
grid AS (SELECT vehicle_type, dayname(start) AS day_of_week, hour(start) AS hour_of_day FROM hours)
SELECT vehicle_type, day_of_week, hour_of_day, count(trip_co2_kgs) AS trip_count,
    coalesce(sum(trip_co2_kgs), 0) AS total_co2_kgs, avg(trip_co2_kgs) AS mean_co2_kgs,
    sum(trip_distance) FILTER (seconds IS NOT NULL) / (sum(seconds) / 3600) AS overall_mph
FROM grid LEFT JOIN reported USING (vehicle_type, day_of_week, hour_of_day) GROUP BY ALL
