-- uses: legs
SELECT service_date, train_name, train_class, to_station AS station, delay
FROM legs WHERE leg_type = 'dwell' AND service_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-07'
  AND train_class IN ('Személyvonat', 'InterRégió')
