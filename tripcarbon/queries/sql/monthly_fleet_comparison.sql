WITH months AS (
    SELECT trip_year, month_of_year,
        coalesce(sum(trip_co2_kgs) FILTER (vehicle_type = 'yellow_taxi'), 0) AS yellow,
        coalesce(sum(trip_co2_kgs) FILTER (vehicle_type = 'green_taxi'), 0) AS green
    FROM fleet_months LEFT JOIN reported USING (vehicle_type, trip_year, month_of_year) GROUP BY ALL
)
SELECT m.trip_year, m.month_of_year, m.yellow AS yellow_co2_kgs, m.green AS green_co2_kgs,
    m.green / nullif(m.yellow + m.green, 0) AS green_share,
    m.yellow / nullif(e.yellow, 0) AS yellow_year_ratio, m.green / nullif(e.green, 0) AS green_year_ratio
FROM months m LEFT JOIN months e ON e.trip_year = m.trip_year - 1 AND e.month_of_year = m.month_of_year
