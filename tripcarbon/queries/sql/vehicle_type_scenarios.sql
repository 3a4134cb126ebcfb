WITH years AS (
    SELECT fleet, trip_year, sum(trip_distance) AS total_miles
    FROM clean WHERE trip_year BETWEEN 2015 AND 2024 GROUP BY ALL
),
scenarios AS (
    SELECT DISTINCT vehicle_type AS scenario_type, fuel_type, mpg_city, co2_grams_per_mile,
        unnest(['yellow', 'green']) AS fleet
    FROM vehicle_emissions WHERE co2_grams_per_mile >= 0
)
SELECT fleet, trip_year, scenario_type, fuel_type, mpg_city, co2_grams_per_mile, total_miles,
    total_miles * (co2_grams_per_mile / 1000) AS scenario_co2_kgs,
    CASE WHEN mpg_city > 0 THEN total_miles / mpg_city END AS city_gallons
FROM years JOIN scenarios USING (fleet)
