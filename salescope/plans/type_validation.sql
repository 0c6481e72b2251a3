-- uses: feed_values
SELECT s.table_name, s.field, s.declared_type,
       CAST(count(v.value) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE v.value IS NOT NULL AND (
              (s.declared_type = 'double' AND NOT regexp_matches(v.value,
                 '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$'))
              OR (s.declared_type = 'timestamp' AND (CASE
                    WHEN regexp_matches(v.value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                      THEN try_strptime(v.value, '%Y-%m-%d %H:%M:%S')
                    WHEN regexp_matches(v.value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                      THEN try_strptime(v.value, '%Y-%m-%d') END) IS NULL))) AS BIGINT) AS mismatches,
       round(100.0 * count(*) FILTER (WHERE v.value IS NOT NULL AND (
              (s.declared_type = 'double' AND NOT regexp_matches(v.value,
                 '^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$'))
              OR (s.declared_type = 'timestamp' AND (CASE
                    WHEN regexp_matches(v.value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                      THEN try_strptime(v.value, '%Y-%m-%d %H:%M:%S')
                    WHEN regexp_matches(v.value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                      THEN try_strptime(v.value, '%Y-%m-%d') END) IS NULL)))
             / nullif(count(v.value), 0), 2) AS mismatch_pct
FROM field_specs s LEFT JOIN feed_values v ON s.table_name = v.table_name AND s.field = v.field
WHERE s.declared_type <> 'string'
GROUP BY s.table_name, s.field, s.declared_type
