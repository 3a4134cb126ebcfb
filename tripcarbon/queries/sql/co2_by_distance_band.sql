WITH bands AS (
    SELECT vehicle_type, CAST(band AS INT) AS band_max_miles, count(trip_co2_kgs) AS trip_count,
        coalesce(sum(trip_co2_kgs), 0) AS total_co2_kgs
    FROM (SELECT vehicle_type, unnest(range(1, 101)) AS band FROM fleets)
    LEFT JOIN (SELECT *, ceil(trip_distance) AS band FROM reported) USING (vehicle_type, band)
    GROUP BY ALL
)
SELECT *, sum(total_co2_kgs) OVER (PARTITION BY vehicle_type ORDER BY band_max_miles)
    / nullif(sum(total_co2_kgs) OVER (PARTITION BY vehicle_type), 0) AS cumulative_co2_share
FROM bands
