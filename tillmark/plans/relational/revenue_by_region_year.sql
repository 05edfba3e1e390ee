WITH lines AS (
    SELECT l_orderkey,
           try_cast(l_extendedprice::VARCHAR AS DECIMAL(12, 2)) AS price,
           try_cast(l_discount::VARCHAR AS DECIMAL(4, 2)) AS discount
    FROM lineitem
    WHERE l_returnflag <> 'R'
)
SELECT r_name, year(o_orderdate) AS order_year, count(*) AS line_count,
       sum(price * (1 - discount))::VARCHAR::DOUBLE AS revenue
FROM lines
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
