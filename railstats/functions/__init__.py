"""Column expressions: clock parsing, midnight repair, name cleaning, bands, formats."""

from railstats.functions.columns import (
    blank_to_null, is_decimal, parse_decimal, is_clock, clock_minutes, unwrap_midnight,
    train_number, squish, strip_date_suffix, strip_line_codes, rewrite_names, train_name,
    classify, delay_band, format_stat, format_number_trimmed, iso_year, iso_week,
    iso_weekday, year_week_label, make_date_safe, date_range_label, point_geojson,
    line_geojson,
)
