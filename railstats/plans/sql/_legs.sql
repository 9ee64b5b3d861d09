-- Shared steps: current stops, cleaning, legs, names and labels (DuckDB).
WITH
latest AS (
  SELECT service_date, max(delivered_at) AS delivered_at FROM raw_stops GROUP BY service_date
),
cur AS (
  SELECT r.* FROM raw_stops r JOIN latest l USING (service_date, delivered_at)
),
blank AS (
  SELECT service_date, run_id, title, source_pos, stop_seq, station,
         nullif(km, '') AS km, nullif(sched_arr, '') AS sched_arr,
         nullif(sched_dep, '') AS sched_dep, nullif(act_arr, '') AS act_arr,
         nullif(act_dep, '') AS act_dep
  FROM cur
),
foreign_st AS (SELECT DISTINCT station FROM blank WHERE km IS NULL),
dom AS (
  SELECT * FROM blank b
  WHERE NOT (b.service_date = DATE '2025-07-07' AND b.station IN (SELECT station FROM foreign_st))
),
meas AS (
  SELECT *,
         CASE WHEN regexp_full_match(km, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
              THEN TRY_CAST(trim(km, E' \t\n\r\f\v') AS DOUBLE) END AS km_num
  FROM dom WHERE km IS NOT NULL
),
mins AS (
  SELECT *,
    CASE WHEN regexp_full_match(substr(sched_arr, 1, 2), '[0-9]{2}') AND regexp_full_match(substr(sched_arr, 4, 2), '[0-9]{2}')
         THEN CAST(substr(sched_arr, 1, 2) AS INTEGER) * 60 + CAST(substr(sched_arr, 4, 2) AS INTEGER) END AS sa,
    CASE WHEN regexp_full_match(substr(sched_dep, 1, 2), '[0-9]{2}') AND regexp_full_match(substr(sched_dep, 4, 2), '[0-9]{2}')
         THEN CAST(substr(sched_dep, 1, 2) AS INTEGER) * 60 + CAST(substr(sched_dep, 4, 2) AS INTEGER) END AS sd,
    CASE WHEN regexp_full_match(substr(act_arr, 1, 2), '[0-9]{2}') AND regexp_full_match(substr(act_arr, 4, 2), '[0-9]{2}')
         THEN CAST(substr(act_arr, 1, 2) AS INTEGER) * 60 + CAST(substr(act_arr, 4, 2) AS INTEGER) END AS aa0,
    CASE WHEN regexp_full_match(substr(act_dep, 1, 2), '[0-9]{2}') AND regexp_full_match(substr(act_dep, 4, 2), '[0-9]{2}')
         THEN CAST(substr(act_dep, 1, 2) AS INTEGER) * 60 + CAST(substr(act_dep, 4, 2) AS INTEGER) END AS ad0
  FROM meas
),
masked AS (
  SELECT *,
    CASE WHEN ad0 - aa0 >= -720 AND ad0 - aa0 < 0 THEN NULL ELSE aa0 END AS aa,
    CASE WHEN ad0 - aa0 >= -720 AND ad0 - aa0 < 0 THEN NULL ELSE ad0 END AS ad
  FROM mins
),
nullday AS (SELECT service_date FROM masked GROUP BY service_date HAVING count(run_id) = 0),
titles AS (
  SELECT service_date, title, min(source_pos) AS first_source_pos
  FROM masked WHERE service_date IN (SELECT service_date FROM nullday)
  GROUP BY service_date, title
),
numbered_titles AS (
  SELECT *, CAST(rank() OVER (PARTITION BY service_date ORDER BY first_source_pos, title) AS BIGINT) AS new_id
  FROM titles
),
numbered AS (
  SELECT m.* REPLACE (coalesce(m.run_id, t.new_id) AS run_id)
  FROM masked m LEFT JOIN numbered_titles t USING (service_date, title)
),
dedup AS (
  SELECT DISTINCT service_date, run_id, title, source_pos, stop_seq, station, km_num, sa, sd, aa, ad
  FROM numbered
),
runfacts AS (
  SELECT *, count(*) OVER (PARTITION BY service_date, run_id) AS n_stops,
         bool_or(aa IS NOT NULL OR ad IS NOT NULL) OVER (PARTITION BY service_date, run_id) AS tracked,
         min(title) OVER (PARTITION BY service_date, run_id) AS run_title
  FROM dedup
),
usable AS (
  SELECT *, row_number() OVER (PARTITION BY service_date, run_id ORDER BY source_pos, stop_seq) AS i
  FROM runfacts WHERE n_stops >= 2 AND tracked
),
seq AS (
  SELECT *, lag(station) OVER w AS p_station, lag(km_num) OVER w AS p_km,
         lag(sd) OVER w AS p_sd, lag(ad) OVER w AS p_ad, first_value(sd) OVER w AS sd1
  FROM usable WINDOW w AS (PARTITION BY service_date, run_id ORDER BY i)
),
raw_legs AS (
  SELECT service_date, run_id, title, 1 AS leg_seq, 'origin' AS leg_type,
         station AS from_station, station AS to_station, km_num AS from_km, km_num AS to_km,
         0 AS s, ad - sd AS a, 0 AS cs, ad - sd AS ca
  FROM seq WHERE i = 1
  UNION ALL
  SELECT service_date, run_id, title, CAST(2 * i - 2 AS INTEGER),
         CASE WHEN i = n_stops THEN 'final_segment' ELSE 'segment' END,
         p_station, station, p_km, km_num, sa - p_sd, aa - p_ad, sa - sd1, aa - sd1
  FROM seq WHERE i >= 2
  UNION ALL
  SELECT service_date, run_id, title, CAST(2 * i - 1 AS INTEGER), 'dwell',
         station, station, km_num, km_num, sd - sa, ad - aa, sd - sd1, ad - sd1
  FROM seq WHERE i >= 2 AND i < n_stops
),
wrapped AS (
  SELECT *,
    coalesce(s < -720, false) OR coalesce(a < -720, false) OR coalesce(cs < -720, false) OR coalesce(ca < -720, false) AS w720,
    CASE WHEN s < -720 THEN s + 1440 ELSE s END AS s2,
    CASE WHEN a < -720 THEN a + 1440 ELSE a END AS a2,
    CASE WHEN cs < -720 THEN cs + 1440 ELSE cs END AS cs2,
    CASE WHEN ca < -720 THEN ca + 1440 ELSE ca END AS ca2
  FROM raw_legs
),
ovr AS (SELECT DISTINCT service_date, title FROM wrap_overrides),
flagged AS (
  SELECT w.service_date, w.run_id, w.leg_seq, w.leg_type, w.title, w.from_station, w.to_station,
         w.from_km, w.to_km,
         CAST(w.s2 AS INTEGER) AS sched_min, CAST(w.a2 AS INTEGER) AS act_min,
         CAST(w.cs2 AS INTEGER) AS cum_sched_min,
         CAST(CASE WHEN o.title IS NOT NULL AND w.ca2 < -600 THEN w.ca2 + 1440 ELSE w.ca2 END AS INTEGER) AS cum_act_min,
         w.w720, (o.title IS NOT NULL AND coalesce(w.ca2 < -600, false)) AS wover
  FROM wrapped w LEFT JOIN ovr o ON w.service_date = o.service_date AND w.title = o.title
),
decomposed AS (
  SELECT service_date, run_id, leg_seq, leg_type, title, from_station, to_station, from_km, to_km,
         sched_min, act_min, cum_sched_min, cum_act_min,
         act_min - sched_min AS delay, cum_act_min - cum_sched_min AS cum_delay
  FROM flagged
),
named AS (
  SELECT d.* REPLACE (coalesce(a1.good_name, d.from_station) AS from_station,
                      coalesce(a2.good_name, d.to_station) AS to_station),
         CASE WHEN regexp_full_match(split_part(d.title, ' ', 1), '[+-]?[0-9]+')
              THEN TRY_CAST(split_part(d.title, ' ', 1) AS INTEGER) END AS train_number,
         replace(
           CASE WHEN d.service_date BETWEEN DATE '2025-06-11' AND DATE '2025-06-20'
                THEN regexp_replace(
                       regexp_replace(trim(regexp_replace(d.title, '[\s\p{Z}\x{FEFF}\x{0B}]+', ' ', 'g')),
                                      ', 2025\.06\.(1[1-9]|20)\.', '', 'g'),
                       '(^| )((S|Z|G|IR)[0-9]+ )+', '\1', 'g')
                ELSE regexp_replace(trim(regexp_replace(d.title, '[\s\p{Z}\x{FEFF}\x{0B}]+', ' ', 'g')),
                                    ', 2025\.06\.(1[1-9]|20)\.', '', 'g')
           END, 'TramTrain 1', 'TramTrain') AS train_name
  FROM decomposed d
  LEFT JOIN (SELECT DISTINCT bad_name, good_name FROM station_aliases) a1 ON d.from_station = a1.bad_name
  LEFT JOIN (SELECT DISTINCT bad_name, good_name FROM station_aliases) a2 ON d.to_station = a2.bad_name
),
name_counts AS (
  SELECT train_number, train_name, count(*) AS n FROM named GROUP BY train_number, train_name
),
ranked_names AS (
  SELECT *, row_number() OVER (PARTITION BY train_number ORDER BY n DESC, train_name COLLATE "binary") AS r,
         sum(n) OVER (PARTITION BY train_number) AS n_legs
  FROM name_counts
),
labels AS (
  SELECT train_number, train_name AS train_label, CAST(n_legs AS BIGINT) AS n_legs,
    CASE
      WHEN train_number IN (826, 829, 900, 901, 902, 903, 904, 905, 906, 907, 908, 909, 913, 914,
                            915, 916, 918, 919, 921, 922, 923, 924, 925, 926, 927, 928, 929, 934,
                            937, 938, 950, 951, 952, 953, 954, 955, 956, 957, 958, 959, 963, 964,
                            966, 967) THEN 'InterCity'
      WHEN contains(lower(train_name), 'international') THEN 'International'
      WHEN contains(lower(train_name), 'interregional') THEN 'Interregional'
      WHEN contains(lower(train_name), 'night jet') THEN 'Night Jet'
      WHEN contains(lower(train_name), 'euronight') THEN 'EuroNight'
      WHEN contains(lower(train_name), 'euregio') THEN 'EuRegio'
      WHEN contains(lower(train_name), 'eurocity') THEN 'EuroCity'
      WHEN contains(lower(train_name), 'sebesvonat') THEN 'Sebesvonat'
      WHEN contains(lower(train_name), 'expresszvonat') THEN 'Expresszvonat'
      WHEN contains(lower(train_name), 'tramtrain') THEN 'TramTrain'
      WHEN contains(lower(train_name), 'gyorsvonat') THEN 'Gyorsvonat'
      WHEN contains(lower(train_name), 'railjet xpress') THEN 'Railjet xpress'
      WHEN contains(lower(train_name), 'railjet') THEN 'Railjet'
      WHEN contains(lower(train_name), 'interrégió') THEN 'InterRégió'
      WHEN contains(lower(train_name), 'intercity') THEN 'InterCity'
      WHEN contains(lower(train_name), 'személyvonat') THEN 'Személyvonat'
      WHEN contains(lower(train_name), 'vonatpótló autóbusz') THEN 'Vonatpótló autóbusz'
      ELSE 'Egyéb'
    END AS train_class
  FROM ranked_names WHERE r = 1
),
legs AS (
  SELECT n.service_date, n.run_id, n.leg_seq, n.leg_type, n.title, n.from_station, n.to_station,
         n.from_km, n.to_km, n.sched_min, n.act_min, n.cum_sched_min, n.cum_act_min, n.delay,
         n.cum_delay, n.train_number, n.train_name, l.train_label, l.train_class
  FROM named n LEFT JOIN labels l ON n.train_number IS NOT DISTINCT FROM l.train_number
),
arrivals AS (SELECT * FROM legs WHERE leg_type IN ('segment', 'final_segment'))
