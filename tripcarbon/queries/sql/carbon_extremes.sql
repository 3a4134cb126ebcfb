WITH means AS (
    SELECT vehicle_type, question, ordinal, bucket, avg(trip_co2_kgs) AS mean FROM bucketed
    WHERE trip_year BETWEEN 2015 AND 2024 AND NOT (question = 'week' AND ordinal = 53) GROUP BY ALL
)
SELECT vehicle_type, question,
    first(bucket ORDER BY round(mean, 9), ordinal) AS lightest_bucket,
    first(mean ORDER BY round(mean, 9), ordinal) AS lightest_mean_kgs,
    first(bucket ORDER BY round(mean, 9) DESC, ordinal) AS heaviest_bucket,
    first(mean ORDER BY round(mean, 9) DESC, ordinal) AS heaviest_mean_kgs
FROM means GROUP BY ALL
