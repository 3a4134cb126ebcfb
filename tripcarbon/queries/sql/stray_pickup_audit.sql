SELECT fleet, source_year, source_month, count(*) AS row_count,
    count(*) FILTER (lag_months = 0) AS in_month_rows,
    count(*) FILTER (lag_months > 0) AS late_rows,
    count(*) FILTER (lag_months < 0) AS future_rows,
    count(*) FILTER (pickup_ts IS NULL) AS null_pickup_rows,
    count(*) FILTER (year(pickup_ts) <> source_year) AS other_year_rows,
    max(lag_months) AS max_lag_months
FROM raw_trips GROUP BY ALL
