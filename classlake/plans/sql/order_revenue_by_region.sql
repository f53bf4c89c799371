SELECT r.r_name, count(*)::BIGINT AS n_orders, sum(CAST(o.o_totalprice AS DECIMAL(18,2))) AS revenue
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey JOIN region r ON n.n_regionkey = r.r_regionkey
GROUP BY r.r_name
