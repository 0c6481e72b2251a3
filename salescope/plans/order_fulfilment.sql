WITH lines AS (
  SELECT l_orderkey, count(*) AS order_lines,
         count(*) FILTER (l_linestatus IS DISTINCT FROM 'F') AS open_lines,
         sum(l_quantity) FILTER (l_linestatus IS DISTINCT FROM 'F') AS open_units,
         CAST(max(l_shipdate) FILTER (l_linestatus = 'F') AS DATE) AS last_shipped
  FROM lineitem GROUP BY l_orderkey)
SELECT coalesce(o_orderkey, l_orderkey) AS order_key, o_custkey AS customer_key,
       coalesce(order_lines, 0) AS order_lines, coalesce(open_lines, 0) AS open_lines,
       coalesce(open_units, 0) AS open_units, last_shipped,
       CASE WHEN o_orderkey IS NULL THEN 'no_order' WHEN l_orderkey IS NULL THEN 'no_lines'
            WHEN open_lines = 0 THEN 'shipped' WHEN open_lines = order_lines THEN 'open' ELSE 'partial' END AS status
FROM orders FULL JOIN lines ON o_orderkey = l_orderkey
