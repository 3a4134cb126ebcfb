WITH winners AS (
    SELECT vehicle_type, revision_id, co2_grams_per_mile AS new_grams FROM emission_revisions
    WHERE co2_grams_per_mile IS NOT NULL AND effective_from <= DATE '2024-12-31'
    QUALIFY row_number() OVER (PARTITION BY vehicle_type ORDER BY effective_from DESC, revision_id DESC) = 1
),
years AS (
    SELECT vehicle_type, trip_year, count(*) AS trip_count, sum(trip_distance) AS miles
    FROM clean WHERE trip_year BETWEEN 2015 AND 2024 GROUP BY ALL
),
old_totals AS (SELECT vehicle_type, trip_year, sum(trip_co2_kgs) AS co2_before_kgs FROM enriched GROUP BY ALL)
SELECT vehicle_type, trip_year, trip_count, co2_before_kgs,
    coalesce(miles * (new_grams / 1000), co2_before_kgs) AS co2_after_kgs, revision_id
FROM years JOIN old_totals USING (vehicle_type, trip_year) LEFT JOIN winners USING (vehicle_type)
