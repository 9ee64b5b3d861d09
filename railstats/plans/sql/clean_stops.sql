-- uses: legs
SELECT service_date, run_id, CAST(i AS INTEGER) AS stop_no, title, source_pos, stop_seq, station,
       km_num AS km, sa AS sched_arr_min, sd AS sched_dep_min, aa AS act_arr_min, ad AS act_dep_min
FROM usable
