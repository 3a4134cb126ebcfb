WITH means AS (
    SELECT vehicle_type, question, ordinal, bucket AS answer, avg(trip_co2_kgs) AS co2_kgs FROM bucketed
    WHERE trip_year BETWEEN 2015 AND 2024 AND NOT (question = 'week' AND ordinal = 53) GROUP BY ALL
)
SELECT vehicle_type, question, extreme, answer, co2_kgs,
    printf('%s, 2015-2024: the %s %s is %s, with a mean of %s kg CO2 per trip',
        vehicle_type, extreme, question, answer, round(co2_kgs::DECIMAL(38, 9), 5)::TEXT) AS label
FROM (SELECT *, unnest(['lightest', 'heaviest']) AS extreme, unnest([1, -1]) AS direction FROM means)
QUALIFY row_number() OVER (
    PARTITION BY vehicle_type, question, extreme ORDER BY direction * round(co2_kgs, 9), ordinal
) = 1
UNION ALL
SELECT vehicle_type, 'trip', 'heaviest', strftime(pickup_ts, '%Y-%m-%d %H:%M:%S') AS answer, trip_co2_kgs,
    printf('%s, 2015-2024: the heaviest trip began at %s and emitted %s kg CO2 over %s miles',
        vehicle_type, answer, round(trip_co2_kgs::DECIMAL(38, 9), 5)::TEXT,
        round(trip_distance_mi::DECIMAL(38, 9), 2)::TEXT)
FROM ranked QUALIFY place = min(place) OVER (PARTITION BY vehicle_type)
