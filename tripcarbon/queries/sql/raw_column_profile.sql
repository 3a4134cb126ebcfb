WITH cells AS (
    SELECT 'yellow' AS fleet, * FROM (
        SELECT source_year, {'text': CAST(COLUMNS(* EXCLUDE (source_year, source_month)) AS TEXT)} FROM yellow_tripdata
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE source_year)))
    UNION ALL
    SELECT 'green' AS fleet, * FROM (
        SELECT source_year, {'text': CAST(COLUMNS(* EXCLUDE (source_year, source_month)) AS TEXT)} FROM green_tripdata
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE source_year)))
),
valued AS (
    SELECT *, CASE WHEN number = 0 THEN '0' ELSE cell.text END AS value FROM (
        SELECT *, CASE WHEN column_name <> 'store_and_fwd_flag' THEN TRY_CAST(cell.text AS DOUBLE) END AS number
        FROM cells
    )
)
SELECT fleet, source_year, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
FROM valued GROUP BY ALL
