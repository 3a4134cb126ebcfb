SELECT
    CASE WHEN day_of_month IS NOT NULL THEN 'day' WHEN month_of_year IS NOT NULL THEN 'month'
        WHEN trip_year IS NOT NULL THEN 'year' WHEN vehicle_type IS NOT NULL THEN 'fleet' ELSE 'all' END AS grain,
    vehicle_type, trip_year, month_of_year, day_of_month, count(*) AS trip_count, sum(trip_distance) AS total_miles,
    sum(trip_co2_kgs) AS total_co2_kgs, avg(trip_co2_kgs) AS mean_co2_kgs
FROM (SELECT *, CAST(day(pickup_ts) AS INT) AS day_of_month FROM reported)
GROUP BY ROLLUP (vehicle_type, trip_year, month_of_year, day_of_month) HAVING count(*) > 0
