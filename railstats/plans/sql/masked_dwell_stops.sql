-- uses: legs
SELECT service_date, source_pos, stop_seq, station, act_arr, act_dep, ad0 - aa0 AS diff_min
FROM mins WHERE ad0 - aa0 >= -720 AND ad0 - aa0 < 0
