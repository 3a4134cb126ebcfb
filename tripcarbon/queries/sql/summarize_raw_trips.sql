SELECT fleet, source_year, count(source_month) AS row_count,
    coalesce(avg(trip_distance) FILTER (isfinite(trip_distance)), 0) AS mean_distance_mi
FROM source_years LEFT JOIN raw_trips USING (fleet, source_year)
GROUP BY GROUPING SETS ((fleet, source_year), (fleet))
