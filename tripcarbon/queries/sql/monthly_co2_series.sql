SELECT vehicle_type, trip_year, month_of_year,
    strftime(make_date(trip_year, month_of_year, 1), '%Y-%b') AS period_label,
    CAST(date_diff('month', DATE '2015-01-01', make_date(trip_year, month_of_year, 1)) AS INT) AS period_index,
    coalesce(sum(trip_co2_kgs), 0) AS total_co2_kgs
FROM fleet_months LEFT JOIN reported USING (vehicle_type, trip_year, month_of_year) GROUP BY ALL
