WITH listed AS (
    SELECT file_name, count(*) AS entries, max(edition) AS latest_edition, max(published_at) AS last_published_at
    FROM trip_files GROUP BY ALL
),
arrived AS (SELECT fleet, source_year, source_month, count(*) AS arrivals FROM raw_trips GROUP BY ALL)
SELECT fleet, source_year, source_month, coalesce(entries, 0) AS listings, latest_edition, last_published_at,
    coalesce(arrivals, 0) AS raw_rows,
    CASE WHEN listings > 0 THEN if(raw_rows > 0, 'ok', 'empty') ELSE if(raw_rows > 0, 'unlisted', 'missing') END AS status
FROM source_months LEFT JOIN listed USING (file_name) LEFT JOIN arrived USING (fleet, source_year, source_month)
