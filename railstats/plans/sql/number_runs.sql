-- uses: legs
SELECT service_date, title, first_source_pos, new_id AS run_id FROM numbered_titles
