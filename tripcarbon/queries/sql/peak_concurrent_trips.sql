WITH events AS (
    SELECT fleet, unnest([pickup_ts, dropoff_ts]) AS instant, unnest([1, -1]) AS change
    FROM clean WHERE trip_year BETWEEN 2015 AND 2024 AND dropoff_ts IS NOT NULL
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY fleet ORDER BY instant) AS under_way FROM events)
SELECT fleet, CAST(instant AS DATE) AS pickup_date, count(*) AS trip_count,
    CAST(max(under_way) AS BIGINT) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels WHERE change = 1 GROUP BY ALL
