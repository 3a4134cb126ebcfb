SELECT vehicle_type, trip_year,
    CAST(count(DISTINCT hour_of_day) AS INT) AS hours_seen,
    CAST(count(DISTINCT day_of_week) AS INT) AS weekdays_seen,
    CAST(count(DISTINCT nullif(week_of_year, 53)) AS INT) AS weeks_seen,
    CAST(count(DISTINCT month_of_year) AS INT) AS months_seen,
    weekdays_seen < 7 OR months_seen < 12 AS incomplete
FROM fleet_years LEFT JOIN reported USING (vehicle_type, trip_year)
GROUP BY GROUPING SETS ((vehicle_type, trip_year), (vehicle_type))
