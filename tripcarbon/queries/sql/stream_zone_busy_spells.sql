WITH pauses AS (
    SELECT *, epoch_us(pickup_ts) - lag(epoch_us(pickup_ts)) OVER (PARTITION BY pu_location_id ORDER BY pickup_ts) AS pause
    FROM raw_trips WHERE year(pickup_ts) BETWEEN 2015 AND 2024 AND miles_ok AND pu_location_id IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (pause > 600000000) OVER (PARTITION BY pu_location_id ORDER BY pickup_ts) AS spell
    FROM pauses
)
SELECT pu_location_id, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup, count(*) AS row_count,
    sum(trip_distance) AS total_miles
FROM spells GROUP BY pu_location_id, spell HAVING row_count >= 5
