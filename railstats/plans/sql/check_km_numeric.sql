-- uses: legs
SELECT service_date, source_pos, stop_seq, station, km
FROM dom
WHERE km IS NOT NULL
  AND NOT regexp_full_match(km, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
