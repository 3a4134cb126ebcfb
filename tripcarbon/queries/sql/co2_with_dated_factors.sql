WITH revisions AS (
    SELECT vehicle_type, effective_from, arg_max(co2_grams_per_mile, revision_id) AS grams
    FROM emission_revisions WHERE effective_from IS NOT NULL AND co2_grams_per_mile IS NOT NULL GROUP BY ALL
)
SELECT t.vehicle_type, trip_year, month_of_year, count(*) AS trip_count, count(*) - count(grams) AS uncovered_trips,
    sum(trip_distance * (grams / 1000)) AS total_co2_kgs
FROM clean t ASOF LEFT JOIN revisions r ON r.vehicle_type = t.vehicle_type AND CAST(pickup_ts AS DATE) >= effective_from
WHERE trip_year BETWEEN 2015 AND 2024 GROUP BY ALL
