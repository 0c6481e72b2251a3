-- uses: feed_values
SELECT table_name, field, min_value, max_value, CAST(count(x) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE isnan(x) OR x < min_value OR x > max_value) AS BIGINT)
         AS out_of_range,
       round(100.0 * count(*) FILTER (WHERE isnan(x) OR x < min_value OR x > max_value)
             / nullif(count(x), 0), 2) AS out_pct
FROM (SELECT s.table_name, s.field, s.min_value, s.max_value,
             CASE WHEN regexp_matches(v.value,
                    '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$')
                  THEN TRY_CAST(v.value AS DOUBLE) END AS x
      FROM field_specs s LEFT JOIN feed_values v
        ON s.table_name = v.table_name AND s.field = v.field
      WHERE s.min_value IS NOT NULL OR s.max_value IS NOT NULL) p
GROUP BY table_name, field, min_value, max_value
