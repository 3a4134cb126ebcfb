WITH counts AS (
    SELECT count(*) - (SELECT count(*) FROM factors) AS duplicate_rows,
        count(*) FILTER (co2_grams_per_mile < 0) AS negative_co2,
        count(*) - count(*) FILTER (vehicle_year_avg BETWEEN 1980 AND 2035) AS model_year,
        (SELECT count(*) FROM (SELECT 1 FROM factors GROUP BY vehicle_type HAVING count(vehicle_type) > 1))
            AS conflicting_types
    FROM vehicle_emissions
)
SELECT *, if(check_name = 'conflicting_types', 'warn', 'error') AS severity, violations = 0 AS passed
FROM counts UNPIVOT (violations FOR check_name IN (COLUMNS(*)))
