-- uses: legs
SELECT service_date, 'wrap_720' AS rule, count(*) AS n_legs FROM flagged WHERE w720 GROUP BY service_date
UNION ALL
SELECT service_date, 'wrap_override', count(*) FROM flagged WHERE wover GROUP BY service_date
