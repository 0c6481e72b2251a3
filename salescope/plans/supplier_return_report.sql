SELECT CASE grouping_id(r_name, n_name, l_suppkey) WHEN 0 THEN 'supplier' WHEN 1 THEN 'nation'
            WHEN 3 THEN 'region' ELSE 'all' END AS level,
       r_name AS region, n_name AS nation, l_suppkey AS supplier_key, count(*) AS order_lines,
       count(*) FILTER (l_returnflag = 'R') AS returned_lines,
       count(*) FILTER (l_returnflag = 'R') / count(*) AS return_rate,
       count(DISTINCT l_partkey) FILTER (l_returnflag = 'R') AS returned_parts
FROM lineitem LEFT JOIN supplier ON s_suppkey = l_suppkey LEFT JOIN nation ON n_nationkey = s_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY GROUPING SETS ((r_name, n_name, l_suppkey), (r_name, n_name), (r_name), ())
