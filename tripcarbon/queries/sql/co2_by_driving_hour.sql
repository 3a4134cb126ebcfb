WITH spans AS (
    SELECT *, date_trunc('second', pickup_ts) AS began, date_trunc('second', dropoff_ts) AS ended,
        unnest(range(date_trunc('hour', pickup_ts), coalesce(ended, began + INTERVAL 1 SECOND), INTERVAL 1 HOUR))
            AS hour_start
    FROM reported
)
SELECT vehicle_type, hour_start, count(*) AS active_trips,
    sum(trip_co2_kgs * coalesce(
        date_diff('second', greatest(began, hour_start), least(ended, hour_start + INTERVAL 1 HOUR)) / seconds, 1
    )) AS co2_kgs
FROM spans GROUP BY ALL
