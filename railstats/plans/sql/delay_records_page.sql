-- uses: legs
rec AS (
  SELECT service_date, train_name, train_class, to_station AS station, cum_delay AS delay
  FROM arrivals WHERE service_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-07'
    AND contains(strip_accents(lower(train_name)), 'zivatar')
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY delay DESC NULLS LAST, service_date,
                                 train_name COLLATE "binary", station COLLATE "binary") AS BIGINT) AS rank, *
  FROM rec
)
SELECT rank, service_date, train_name, train_class, station, delay FROM ranked WHERE rank BETWEEN 21 AND 40
