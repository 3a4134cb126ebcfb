SELECT count(*) AS row_count, avg(co2_grams_per_mile) AS mean_co2_grams,
    min(co2_grams_per_mile) AS min_co2_grams, max(co2_grams_per_mile) AS max_co2_grams,
    quantile_cont(co2_grams_per_mile, 0.5) AS median_co2_grams, avg(vehicle_year_avg) AS mean_vehicle_year
FROM vehicle_emissions
