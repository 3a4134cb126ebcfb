SELECT batch_id, count(*) AS line_count, count(*) FILTER (t.bad_values > 0) AS bad_lines,
    CAST(sum(t.bad_values) AS BIGINT) AS bad_values, min(line_id) FILTER (t.bad_values > 0) AS first_bad_line_id,
    bad_lines = 0 AS accepted, if(accepted, line_count, 0) AS stored_lines
FROM typed_lines t GROUP BY batch_id
