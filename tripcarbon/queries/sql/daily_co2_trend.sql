WITH days AS (
    SELECT vehicle_type, CAST(unnest(range(DATE '2015-01-01', DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS pickup_date
    FROM fleets
),
totals AS (
    SELECT vehicle_type, pickup_date, coalesce(sum(trip_co2_kgs), 0) AS kgs
    FROM days LEFT JOIN (SELECT *, CAST(pickup_ts AS DATE) AS pickup_date FROM reported) USING (vehicle_type, pickup_date)
    GROUP BY ALL
)
SELECT vehicle_type, pickup_date, kgs AS total_co2_kgs,
    avg(kgs) OVER (PARTITION BY vehicle_type ORDER BY pickup_date ROWS 6 PRECEDING) AS mean_7d_kgs,
    sum(kgs) OVER (PARTITION BY vehicle_type, year(pickup_date) ORDER BY pickup_date) AS year_to_date_kgs,
    kgs / nullif((lag(kgs, 7) OVER w + lag(kgs, 14) OVER w + lag(kgs, 21) OVER w + lag(kgs, 28) OVER w) / 4, 0)
        AS ratio_to_usual
FROM totals WINDOW w AS (PARTITION BY vehicle_type ORDER BY pickup_date)
