WITH sides AS (
    SELECT fleet, unnest([source_year, source_year + 1]) AS compared_year, unnest([true, false]) AS is_current,
        trip_distance AS miles
    FROM clean
),
shares AS (
    SELECT *,
        count(*) FILTER (is_current) OVER up_to / count(*) FILTER (is_current) OVER whole
            - count(*) FILTER (NOT is_current) OVER up_to / count(*) FILTER (NOT is_current) OVER whole AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY fleet, compared_year), up_to AS (PARTITION BY fleet, compared_year ORDER BY miles)
)
SELECT fleet, compared_year AS source_year, count(*) FILTER (is_current) AS trip_count,
    count(*) FILTER (NOT is_current) AS previous_trip_count, max(abs(gap)) AS ks_distance,
    avg(miles) FILTER (is_current) / avg(miles) FILTER (NOT is_current) AS mean_miles_ratio
FROM shares GROUP BY 1, 2 HAVING trip_count > 0 AND previous_trip_count > 0
