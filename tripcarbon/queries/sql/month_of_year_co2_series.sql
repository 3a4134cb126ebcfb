SELECT vehicle_type, month_of_year, strftime(make_date(2024, month_of_year, 1), '%b') AS month_label,
    coalesce(sum(trip_co2_kgs), 0) AS total_co2_kgs
FROM fleet_months LEFT JOIN reported USING (vehicle_type, trip_year, month_of_year)
WHERE trip_year = 2024 GROUP BY ALL
