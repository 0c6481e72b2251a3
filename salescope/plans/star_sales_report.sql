SELECT r_name AS region, n_name AS nation, p_brand AS brand, CAST(count(*) AS BIGINT) AS order_lines,
       sum(l_quantity) AS units, sum(l_extendedprice * (1 - l_discount)) AS revenue,
       CAST(count(DISTINCT o_custkey) AS BIGINT) AS buyers
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
LEFT JOIN part ON p_partkey = l_partkey
GROUP BY r_name, n_name, p_brand
