WITH gaps AS (
    SELECT fleet, gap_start, lead(gap_start) OVER (PARTITION BY fleet ORDER BY gap_start) AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT fleet, date_trunc('second', pickup_ts) AS gap_start FROM clean WHERE trip_year BETWEEN 2015 AND 2024)
)
SELECT fleet, CAST(row_number() OVER (PARTITION BY fleet ORDER BY gap_seconds DESC, gap_start) AS INT) AS gap_rank,
    gap_start, gap_end, gap_seconds
FROM gaps WHERE gap_end IS NOT NULL QUALIFY gap_rank <= 100
