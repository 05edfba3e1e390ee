SELECT l_returnflag, l_linestatus, count(*) AS line_count,
       sum(l_quantity) FILTER (isfinite(l_quantity)) AS quantity_sum,
       avg(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS price_mean,
       min(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS price_min,
       max(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS price_max,
       max(l_shipdate) AS last_shipdate
FROM lineitem
GROUP BY ALL
