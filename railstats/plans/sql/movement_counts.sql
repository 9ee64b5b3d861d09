-- uses: legs
SELECT from_station AS station, 'departing' AS role, count(*) AS count FROM legs WHERE leg_type = 'origin' GROUP BY from_station
UNION ALL SELECT to_station, 'through', count(*) FROM legs WHERE leg_type = 'segment' GROUP BY to_station
UNION ALL SELECT to_station, 'terminating', count(*) FROM legs WHERE leg_type = 'final_segment' GROUP BY to_station
