-- uses: legs
t AS (SELECT * FROM legs WHERE service_date <> DATE '2025-06-11')
SELECT service_date, 'departing' AS role, count(*) AS count FROM t WHERE leg_type = 'origin' AND from_station = 'Középváros-Központi pályaudvar' GROUP BY service_date
UNION ALL SELECT service_date, 'through', count(*) FROM t WHERE leg_type = 'segment' AND to_station = 'Középváros-Központi pályaudvar' GROUP BY service_date
UNION ALL SELECT service_date, 'terminating', count(*) FROM t WHERE leg_type = 'final_segment' AND to_station = 'Középváros-Központi pályaudvar' GROUP BY service_date
