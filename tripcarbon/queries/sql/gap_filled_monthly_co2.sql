WITH totals AS (SELECT vehicle_type, trip_year, month_of_year, sum(trip_co2_kgs) AS co2 FROM reported GROUP BY ALL),
months AS (
    SELECT vehicle_type, trip_year, month_of_year, coalesce(co2, 0) AS measured,
        trip_year * 12 + month_of_year AS ordinal,
        day(last_day(make_date(trip_year, month_of_year, 1))) AS days,
        (fleet, trip_year, month_of_year) IN (SELECT fleet, source_year, source_month FROM raw_trips) AS has_file
    FROM fleet_months LEFT JOIN totals USING (vehicle_type, trip_year, month_of_year)
),
filed AS (SELECT vehicle_type, ordinal, measured / days AS rate FROM months WHERE has_file)
SELECT m.vehicle_type, trip_year, month_of_year,
    CASE WHEN has_file THEN 'measured' WHEN a.rate + b.rate IS NULL THEN 'unknown' ELSE 'interpolated' END AS basis,
    measured AS measured_co2_kgs,
    CASE WHEN has_file THEN measured
        ELSE days * (a.rate * (b.ordinal - m.ordinal) + b.rate * (m.ordinal - a.ordinal)) / (b.ordinal - a.ordinal)
    END AS estimated_co2_kgs
FROM months AS m
ASOF LEFT JOIN filed AS a ON m.vehicle_type = a.vehicle_type AND m.ordinal > a.ordinal
ASOF LEFT JOIN filed AS b ON m.vehicle_type = b.vehicle_type AND m.ordinal < b.ordinal
