WITH latest AS (SELECT service_date, max(delivered_at) AS delivered_at FROM raw_stops GROUP BY service_date),
stops AS (
  SELECT DISTINCT r.* REPLACE (coalesce(a.good_name, r.station) AS station)
  FROM raw_stops r JOIN latest USING (service_date, delivered_at)
  LEFT JOIN (SELECT DISTINCT bad_name, good_name FROM station_aliases) a ON r.station = a.bad_name
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(sched_arr, 1, 2), '[0-9]{2}') AND regexp_full_match(substr(sched_arr, 4, 2), '[0-9]{2}')
         THEN CAST(substr(sched_arr, 1, 2) AS INTEGER) * 60 + CAST(substr(sched_arr, 4, 2) AS INTEGER) END AS sa,
    CASE WHEN regexp_full_match(substr(sched_dep, 1, 2), '[0-9]{2}') AND regexp_full_match(substr(sched_dep, 4, 2), '[0-9]{2}')
         THEN CAST(substr(sched_dep, 1, 2) AS INTEGER) * 60 + CAST(substr(sched_dep, 4, 2) AS INTEGER) END AS sd
  FROM stops
),
pages AS (
  SELECT service_date, source_pos, first(title ORDER BY stop_seq) AS title, count(*) AS stops,
         string_agg(concat(station, '|', coalesce(sa, -1), '|', coalesce(sd, -1)), ';' ORDER BY stop_seq) AS timetable,
         last(coalesce(sa, -9999) ORDER BY stop_seq) AS arrival, first(coalesce(sd, -9999) ORDER BY stop_seq) AS departure
  FROM timed GROUP BY service_date, source_pos
),
trains AS (
  SELECT *, TRY_CAST(split_part(title, ' ', 1) AS INTEGER) AS train_number FROM pages
  WHERE regexp_full_match(split_part(title, ' ', 1), '[+-]?[0-9]+')
),
daily AS (
  SELECT * FROM trains WHERE train_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY train_number, service_date ORDER BY source_pos) = 1
),
marked AS (
  SELECT *, CASE WHEN timetable = lag(timetable) OVER (PARTITION BY train_number ORDER BY service_date) THEN 0 ELSE 1 END AS changed FROM daily
),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY train_number ORDER BY service_date) AS version FROM marked)
SELECT train_number, CAST(version AS INTEGER) AS version, min(service_date) AS first_date, max(service_date) AS last_date,
       CAST(count(*) AS INTEGER) AS days, CAST(first(stops) AS INTEGER) AS stops,
       CASE WHEN first(arrival) >= 0 AND first(departure) >= 0
            THEN first(arrival) - first(departure) + CASE WHEN first(arrival) < first(departure) THEN 1440 ELSE 0 END END AS planned_minutes
FROM numbered GROUP BY train_number, version
