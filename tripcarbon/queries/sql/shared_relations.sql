-- The relations that the other statements in this folder build on.
WITH delivered AS (
    SELECT 'yellow' AS fleet, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, *
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'green' AS fleet, lpep_pickup_datetime AS pickup_ts, lpep_dropoff_datetime AS dropoff_ts, *
    FROM green_tripdata
),
raw_trips AS (
    SELECT *,
        TRY_CAST(round_even(passenger_count, 0) AS INT) AS riders,
        date_diff('second', date_trunc('second', pickup_ts), date_trunc('second', dropoff_ts)) AS seconds,
        source_year * 12 + source_month - (year(pickup_ts) * 12 + month(pickup_ts)) AS lag_months,
        coalesce(riders > 0, false) AS riders_ok,
        coalesce(isfinite(trip_distance) AND trip_distance > 0 AND trip_distance <= 100, false) AS miles_ok,
        coalesce(seconds BETWEEN 1 AND 86400, true) AS seconds_ok
    FROM delivered
),
clean AS (
    SELECT fleet, fleet || '_taxi' AS vehicle_type, source_year, pickup_ts, dropoff_ts,
        riders AS passenger_count, trip_distance, seconds, pu_location_id, do_location_id,
        trip_distance / (seconds / 3600) AS avg_mph,
        year(pickup_ts) AS trip_year, month(pickup_ts) AS month_of_year, hour(pickup_ts) AS hour_of_day,
        dayname(pickup_ts) AS day_of_week, CAST(weekofyear(pickup_ts) AS INT) AS week_of_year
    FROM raw_trips
    WHERE riders_ok AND miles_ok AND seconds_ok
    QUALIFY row_number() OVER (
        PARTITION BY fleet, source_year, pickup_ts, dropoff_ts, riders, trip_distance
        ORDER BY pu_location_id NULLS LAST, do_location_id NULLS LAST
    ) = 1
),
factors AS (SELECT DISTINCT * FROM vehicle_emissions),
enriched AS (
    SELECT clean.*, trip_distance AS trip_distance_mi, trip_distance * (co2_grams_per_mile / 1000) AS trip_co2_kgs
    FROM clean LEFT JOIN factors USING (vehicle_type)
),
reported AS (SELECT * FROM enriched WHERE trip_year BETWEEN 2015 AND 2024 AND trip_co2_kgs IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY trip_co2_kgs DESC, trip_distance DESC, dropoff_ts NULLS LAST, pickup_ts, passenger_count
    ) AS place
    FROM reported
),
bucketed AS (
    SELECT vehicle_type, trip_year, trip_co2_kgs, unnest([
        {'question': 'hour', 'ordinal': hour_of_day, 'bucket': CAST(hour_of_day AS TEXT)},
        {'question': 'weekday', 'ordinal': coalesce(dayofweek(pickup_ts), 7), 'bucket': strftime(pickup_ts, '%a')},
        {'question': 'week', 'ordinal': week_of_year, 'bucket': CAST(week_of_year AS TEXT)},
        {'question': 'month', 'ordinal': month_of_year, 'bucket': strftime(pickup_ts, '%b')}
    ], recursive := true)
    FROM enriched WHERE trip_co2_kgs IS NOT NULL
),
fleets AS (SELECT fleet, fleet || '_taxi' AS vehicle_type FROM (VALUES ('yellow'), ('green')) AS t(fleet)),
fleet_years AS (SELECT *, unnest(range(2015, 2025)) AS trip_year FROM fleets),
fleet_months AS (SELECT *, unnest(range(1, 13)) AS month_of_year FROM fleet_years),
source_years AS (SELECT fleet, CAST(trip_year AS INT) AS source_year FROM fleet_years),
source_months AS (
    SELECT fleet, CAST(trip_year AS INT) AS source_year, CAST(month_of_year AS INT) AS source_month,
        printf('%s_tripdata_%d-%02d.parquet', fleet, trip_year, month_of_year) AS file_name
    FROM fleet_months
),
winning_reissues AS (
    SELECT split_part(file_name, '_', 1) AS fleet,
        TRY_CAST(file_name[-15:-12] AS INT) AS source_year, TRY_CAST(file_name[-10:-9] AS INT) AS source_month,
        edition, file_id
    FROM trip_files
    WHERE edition > 1 AND regexp_full_match(file_name, '(yellow|green)_tripdata_\d{4}-(0[1-9]|1[0-2])\.parquet')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY edition DESC, file_id DESC) = 1
),
read_lines AS (
    SELECT line_id, batch_id,
        CASE WHEN lower(taxi_color) IN ('yellow_taxi', 'green_taxi') THEN lower(taxi_color) END AS vehicle_type,
        list_count([pickup_datetime, dropoff_datetime, trip_distance, passenger_count]) AS given_values,
        [
            CASE WHEN regexp_full_match(t, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
                AND trim(t) NOT LIKE '0000%' THEN TRY_CAST(trim(t) AS TIMESTAMP) END
            FOR t IN [pickup_datetime, dropoff_datetime]
        ] AS times,
        [
            CASE WHEN regexp_full_match(n, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(trim(n) AS DOUBLE)) THEN TRY_CAST(trim(n) AS DOUBLE) END
            FOR n IN [trip_distance, passenger_count]
        ] AS numbers
    FROM text_trips
),
typed_lines AS (
    SELECT line_id, batch_id, vehicle_type, times[1] AS pickup_ts, times[2] AS dropoff_ts,
        numbers[1] AS trip_distance_mi, TRY_CAST(round_even(numbers[2], 0) AS INT) AS passenger_count,
        given_values - list_count(times) - list_count([trip_distance_mi, passenger_count]) AS bad_values
    FROM read_lines
)
