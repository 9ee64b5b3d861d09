-- uses: legs
m AS (SELECT max(service_date) AS m FROM arrivals),
p AS (SELECT 'day' AS period, 0 AS k UNION ALL SELECT 'week', 7 UNION ALL SELECT 'month', 30),
b AS (SELECT p.period, CAST(m.m - p.k * INTERVAL 1 DAY AS DATE) AS start_date, m.m AS end_date FROM p, m WHERE m.m IS NOT NULL)
SELECT b.period, b.start_date, b.end_date,
  (SELECT strftime(min(service_date), '%Y-%m-%d') || ' - ' || strftime(max(service_date), '%Y-%m-%d')
   FROM arrivals a WHERE a.service_date BETWEEN b.start_date AND b.end_date) AS label
FROM b
