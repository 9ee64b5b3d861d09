-- uses: legs
bounds AS (SELECT max(service_date) AS m FROM arrivals),
per AS (SELECT strftime(min(service_date), '%Y-%m-%d') || ' - ' || strftime(max(service_date), '%Y-%m-%d') AS period FROM arrivals WHERE service_date BETWEEN (SELECT m FROM bounds) - INTERVAL 30 DAY AND (SELECT m FROM bounds)),
g_x AS (
  SELECT train_class, cum_delay AS x, greatest(cum_delay, 0) AS x0 FROM arrivals WHERE cum_delay IS NOT NULL AND (service_date BETWEEN (SELECT m FROM bounds) - INTERVAL 30 DAY AND (SELECT m FROM bounds))
),
g AS (
  SELECT train_class, count(*) AS n,
    count(*) FILTER (WHERE x <= 0) AS b_0_c,
    count(*) FILTER (WHERE x > 0 AND x <= 5) AS b_1_5_c,
    count(*) FILTER (WHERE x > 5 AND x <= 10) AS b_6_10_c,
    count(*) FILTER (WHERE x > 10 AND x <= 15) AS b_11_15_c,
    count(*) FILTER (WHERE x > 15 AND x <= 20) AS b_16_20_c,
    count(*) FILTER (WHERE x > 20 AND x <= 30) AS b_21_30_c,
    count(*) FILTER (WHERE x > 30 AND x <= 45) AS b_31_45_c,
    count(*) FILTER (WHERE x > 45 AND x <= 60) AS b_46_60_c,
    count(*) FILTER (WHERE x > 60) AS b_61_c,
    count(*) FILTER (WHERE x > 5) AS gt5_c, count(*) FILTER (WHERE x > 20) AS gt20_c,
    avg(x0) AS mean, CAST(median(x0) AS DOUBLE) AS median,
    quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.99) AS p99,
    CAST(max(x0) AS DOUBLE) AS max
  FROM g_x GROUP BY train_class
)
SELECT (SELECT period FROM per) AS period, train_class, CAST(n AS BIGINT) AS n, 100.0 * gt5_c / n AS gt5, CAST(gt5_c AS BIGINT) AS gt5_count, 100.0 * gt20_c / n AS gt20, CAST(gt20_c AS BIGINT) AS gt20_count, CAST(mean AS DOUBLE) AS mean, CAST(median AS DOUBLE) AS median, CAST(p90 AS DOUBLE) AS p90 FROM g
