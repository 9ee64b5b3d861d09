-- uses: legs
SELECT service_date, train_name, train_class, to_station AS station, cum_delay AS delay
FROM arrivals WHERE service_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-07'
