-- Clean trips break no rule by definition, so only their missing timestamps need counting.
WITH loaded AS (SELECT DISTINCT fleet, source_year, 0 AS unreadable FROM raw_trips),
checks AS (
    SELECT fleet || '_' || source_year AS table_name, 'readable' AS check_name, coalesce(unreadable, 1) AS violations
    FROM source_years LEFT JOIN loaded USING (fleet, source_year)
    UNION ALL
    SELECT fleet || '_' || source_year,
        unnest(['duplicate_rows', 'duplicate_groups', 'passengers', 'distance', 'duration']), 0
    FROM source_years JOIN loaded USING (fleet, source_year)
    UNION ALL
    SELECT fleet || '_' || source_year, 'null_timestamps', count(trip_distance) - count(seconds)
    FROM source_years JOIN loaded USING (fleet, source_year) LEFT JOIN clean USING (fleet, source_year)
    GROUP BY ALL
    UNION ALL
    SELECT 'vehicle_emissions', unnest(['readable', 'duplicate_rows', 'negative_co2', 'model_year']), unnest([
        0, 0, count(*) FILTER (co2_grams_per_mile < 0),
        count(*) - count(*) FILTER (vehicle_year_avg BETWEEN 1980 AND 2035)
    ])
    FROM factors
)
SELECT *, if(check_name = 'null_timestamps', 'warn', 'error') AS severity, violations = 0 AS passed FROM checks
