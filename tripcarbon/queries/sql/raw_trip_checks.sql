WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fleet, source_year, pickup_ts, dropoff_ts, riders, trip_distance) AS nth
    FROM raw_trips
),
counts AS (
    SELECT fleet || '_' || source_year AS table_name,
        count(*) FILTER (nth > 1) AS duplicate_rows, count(*) FILTER (nth = 2) AS duplicate_groups,
        count(*) FILTER (NOT riders_ok) AS passengers, count(*) FILTER (NOT miles_ok) AS distance,
        count(*) FILTER (NOT seconds_ok) AS duration, count(*) FILTER (seconds IS NULL) AS null_timestamps
    FROM numbered GROUP BY ALL
)
SELECT *, if(check_name = 'null_timestamps', 'warn', 'error') AS severity, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE table_name)))
