SELECT vehicle_type, week_of_year, count(*) AS trip_count, avg(trip_co2_kgs) AS mean_co2_kgs,
    week_of_year <> 53 AS in_ten_year_report
FROM reported GROUP BY ALL
