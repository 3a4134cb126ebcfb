WITH faults AS (
    SELECT CAST(count(source_month) = 0 AS INT) AS missing,
        CAST(count(*) FILTER (NOT riders_ok) > 0 AS INT) + CAST(count(*) FILTER (NOT miles_ok) > 0 AS INT)
            + CAST(count(*) FILTER (NOT seconds_ok) > 0 AS INT)
            + 2 * CAST(count(*) > count(DISTINCT (pickup_ts, dropoff_ts, riders, trip_distance)) AS INT) AS dirt,
        count(source_month) FILTER (seconds IS NULL) > 0 AS raw_warning,
        count(*) FILTER (seconds IS NULL AND riders_ok AND miles_ok) > 0 AS clean_warning
    FROM source_years LEFT JOIN raw_trips USING (fleet, source_year) GROUP BY fleet, source_year
),
factor_faults AS (
    SELECT CAST(count(*) > (SELECT count(*) FROM factors) AS INT) AS repeated,
        CAST(count(*) FILTER (co2_grams_per_mile < 0) > 0 AS INT)
            + CAST(count(*) > count(*) FILTER (vehicle_year_avg BETWEEN 1980 AND 2035) AS INT) AS lasting
    FROM vehicle_emissions
),
stages AS (
    SELECT 'raw' AS stage, sum(missing + dirt) + (SELECT repeated + lasting FROM factor_faults) AS failed,
        count(*) FILTER (raw_warning) AS warnings
    FROM faults
    UNION ALL
    SELECT 'clean', sum(missing) + (SELECT lasting FROM factor_faults), count(*) FILTER (clean_warning) FROM faults
)
SELECT stage, CAST(failed AS BIGINT) AS failed_checks, warnings, failed = 0 AS passed FROM stages
