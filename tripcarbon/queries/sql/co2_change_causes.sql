WITH changes AS (
    SELECT vehicle_type, effective_from, arg_max(co2_grams_per_mile, revision_id) / 1000 AS factor
    FROM emission_revisions
    WHERE effective_from IS NOT NULL AND co2_grams_per_mile IS NOT NULL
    GROUP BY ALL
),
yearly AS (
    SELECT clean.vehicle_type, trip_year, nullif(count(factor) = count(*), false)::INT AS covered,
        covered * sum(trip_distance * factor) AS co2, covered * count(*) AS n, avg(trip_distance) AS d,
        if(count(DISTINCT factor) = 1, any_value(factor), co2 / sum(trip_distance)) AS f
    FROM clean ASOF LEFT JOIN changes
        ON clean.vehicle_type = changes.vehicle_type AND CAST(pickup_ts AS DATE) >= effective_from
    WHERE trip_year BETWEEN 2015 AND 2024
    GROUP BY clean.vehicle_type, trip_year
),
steps AS (
    SELECT b.vehicle_type, b.trip_year, b.co2 AS total_co2_kgs, a.co2 AS previous_co2_kgs,
        a.n, a.d, a.f, b.n - a.n AS dn, b.d - a.d AS dd, b.f - a.f AS df,
        CASE WHEN b.covered IS NULL THEN 'not covered' WHEN a.trip_year IS NULL THEN 'no year before'
            WHEN a.covered IS NULL THEN 'year before not covered' END AS reason
    FROM yearly AS a RIGHT JOIN yearly AS b ON a.vehicle_type = b.vehicle_type AND a.trip_year + 1 = b.trip_year
)
SELECT vehicle_type, trip_year, total_co2_kgs, previous_co2_kgs,
    dn * (d * f + (dd * f + d * df) / 2 + dd * df / 3) AS trips_effect_kgs,
    dd * (n * f + (dn * f + n * df) / 2 + dn * df / 3) AS distance_effect_kgs,
    df * (n * d + (dn * d + n * dd) / 2 + dn * dd / 3) AS factor_effect_kgs, reason
FROM steps
