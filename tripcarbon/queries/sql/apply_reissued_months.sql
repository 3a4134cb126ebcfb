WITH entries AS (
    SELECT fleet, source_year, source_month, edition, true AS was_stored, edition IS NULL AS is_stored, trip_distance
    FROM raw_trips LEFT JOIN winning_reissues USING (fleet, source_year, source_month)
    UNION ALL
    SELECT fleet, source_year, source_month, edition, false, r.file_id IS NOT NULL, trip_distance
    FROM winning_reissues w LEFT JOIN reissued_trips r ON r.file_id = w.file_id
)
SELECT fleet, source_year, source_month, coalesce(max(edition), 1) AS edition,
    count(*) FILTER (was_stored) AS rows_before, count(*) FILTER (is_stored) AS rows_after,
    coalesce(sum(trip_distance) FILTER (is_stored AND trip_distance > 0 AND trip_distance <= 100), 0) AS valid_miles_after
FROM entries GROUP BY ALL
