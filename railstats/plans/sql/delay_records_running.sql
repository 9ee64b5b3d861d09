-- uses: legs
SELECT service_date, train_name, train_class, from_station, to_station, delay
FROM arrivals WHERE service_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-07'
  AND (from_station = 'Középváros-Központi pályaudvar' OR to_station = 'Középváros-Központi pályaudvar')
