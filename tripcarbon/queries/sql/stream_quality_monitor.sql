SELECT fleet, source_year, source_month, vendor_id, count(*) AS row_count,
    count(*) FILTER (NOT riders_ok) AS bad_passengers, count(*) FILTER (NOT miles_ok) AS bad_distance,
    count(*) FILTER (NOT seconds_ok) AS bad_duration,
    count(*) FILTER (NOT (riders_ok AND miles_ok AND seconds_ok)) AS invalid_rows,
    invalid_rows * 10 > row_count AS alert
FROM raw_trips GROUP BY 1, 2, 3, 4
