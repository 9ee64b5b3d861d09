"""Column expressions used throughout the library.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation on the JVM; none calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from railstats.rules import BAND_EDGES, BAND_NAMES, DEFAULT_RULES, FeedRules

# A decimal number: optional white space, optional sign, digits with an
# optional point and fraction (or a point and digits), optional exponent,
# optional white space.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# Exactly two ASCII digits, a colon and two ASCII digits.
CLOCK_PATTERN = r"^[0-9]{2}:[0-9]{2}$"

# White space of any kind, no-break and other Unicode separators included.
SPACE_RUN_PATTERN = r"[\s\p{Z}\x{FEFF}]+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """The empty string becomes null; nothing is trimmed."""
    c = col_(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_decimal(c) -> Column:
    """True where the text is a decimal number as defined by ``DECIMAL_PATTERN``."""
    return col_(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c) -> Column:
    """Text to double; text that is not a decimal number gives null."""
    c = col_(c)
    number = F.regexp_extract(c, DECIMAL_PATTERN, 1)
    return F.when(is_decimal(c), number.try_cast("double"))


def is_clock(c) -> Column:
    return col_(c).rlike(CLOCK_PATTERN)


def clock_minutes(c) -> Column:
    """``HH:MM`` to minutes since midnight, 60 * HH + MM.

    Hours come from characters 1-2 and minutes from 4-5; either half not being
    two ASCII digits gives null.  There is no range check, so ``25:70`` is 1570.
    """
    # character codes are several times quicker to test than patterns
    h1, h2, m1, m2 = (F.ascii(F.substring(col_(c), place, 1)) - 48 for place in (1, 2, 4, 5))
    ok = h1.between(0, 9) & h2.between(0, 9) & m1.between(0, 9) & m2.between(0, 9)
    return F.when(ok, h1 * 600 + h2 * 60 + m1 * 10 + m2)


def unwrap_midnight(c, threshold: int = DEFAULT_RULES.wrap_threshold) -> Column:
    """Add a day (1440 minutes) to a difference strictly below ``threshold``."""
    c = col_(c)
    return F.when(c < threshold, c + 1440).otherwise(c)


def train_number(title) -> Column:
    """The title up to its first U+0020 space, as an integer, else null."""
    token = F.substring_index(col_(title), " ", 1)
    return F.when(token.rlike(r"^[+-]?[0-9]+$"), token.try_cast("int"))


def squish(c) -> Column:
    """Collapse every run of white space to one space and trim the ends."""
    return F.trim(F.regexp_replace(col_(c), SPACE_RUN_PATTERN, " "))


def strip_date_suffix(c, first: dt.date, last: dt.date) -> Column:
    """Remove literal ``, YYYY.MM.DD.`` suffixes for the days ``first``..``last``."""
    days = []
    d = first
    while d <= last:
        days.append(d)
        d += dt.timedelta(days=1)
    alternatives = "|".join(
        f"{x.year:04d}\\.{x.month:02d}\\.{x.day:02d}\\." for x in days
    )
    return F.regexp_replace(col_(c), f", (?:{alternatives})", "")


def strip_line_codes(c, service_date, first: dt.date, last: dt.date,
                     prefixes=DEFAULT_RULES.line_code_prefixes) -> Column:
    """On service days ``first``..``last`` remove whole line-code tokens.

    A token is a prefix such as ``S`` or ``IR`` followed by digits; it is
    removed together with the space after it, so a code that ends the name
    stays.
    """
    c = col_(c)
    alt = "|".join(prefixes)
    pattern = f"(?<=^| )(?:{alt})[0-9]+ "
    d = col_(service_date)
    in_period = d.between(F.lit(first), F.lit(last))
    return F.when(in_period, F.regexp_replace(c, pattern, "")).otherwise(c)


def rewrite_names(c, pairs) -> Column:
    """Literal substring rewrites, applied in order."""
    c = col_(c)
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def train_name(title, service_date, rules: FeedRules = DEFAULT_RULES) -> Column:
    """Cleaned display name of a raw page title."""
    name = squish(title)
    name = strip_date_suffix(name, rules.suffix_first, rules.suffix_last)
    name = strip_line_codes(name, service_date, rules.line_code_first,
                            rules.line_code_last, rules.line_code_prefixes)
    return rewrite_names(name, rules.name_rewrites)


def classify(label, rules=DEFAULT_RULES.class_rules,
             default: str = DEFAULT_RULES.default_class) -> Column:
    """Class of a label: the last rule whose text it contains, ignoring case.

    ``lower`` is Unicode aware, so accented capitals match their small forms.
    """
    low = F.lower(col_(label))
    expr = None
    for rule in reversed(rules):
        cond = low.contains(rule.lower())
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr.otherwise(F.lit(default))


def delay_band(c, edges=BAND_EDGES, names=BAND_NAMES) -> Column:
    """Name of the right-closed band holding the delay."""
    c = col_(c)
    expr = None
    for edge, name in zip(edges, names):
        cond = c <= edge
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.when(c.isNotNull(), F.lit(names[-1]))


def format_number_trimmed(c, decimals: int) -> Column:
    """Fixed-point text with at most ``decimals`` decimals and no trailing zeros."""
    pattern = "0." + "#" * decimals if decimals else "0"
    return F.call_function("format_number", col_(c), F.lit(pattern))


def format_stat(stat, value, count) -> Column:
    """Display cell of a statistic.

    Shares read like ``12.5% (3)``, to one decimal; times have two decimals;
    ``n`` is a plain integer.  Trailing zeros are dropped.
    """
    stat, value, count = col_(stat), col_(value), col_(count)
    share = F.concat(format_number_trimmed(value, 1), F.lit("% ("),
                     count.cast("string"), F.lit(")"))
    return (F.when(stat == "n", value.cast("bigint").cast("string"))
            .when(count.isNotNull(), share)
            .otherwise(format_number_trimmed(value, 2)))


def iso_year(d) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), col_(d)).cast("int")


def iso_week(d) -> Column:
    return F.weekofyear(col_(d)).cast("int")


def iso_weekday(d) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(col_(d)) + 1).cast("int")


def year_week_label(y, w) -> Column:
    """``<iso_year> - <iso_week>`` with the week unpadded."""
    return F.concat_ws(" - ", col_(y).cast("string"), col_(w).cast("string"))


def make_date_safe(y, m, d) -> Column:
    """Date from parts; parts that do not form a valid date give null."""
    text = F.format_string("%04d-%02d-%02d", col_(y), col_(m), col_(d))
    ok = col_(y).isNotNull() & col_(m).isNotNull() & col_(d).isNotNull()
    return F.when(ok & col_(y).between(1, 9999), F.try_to_date(text, "yyyy-MM-dd"))


def date_range_label(first, last) -> Column:
    """``first - last`` with both dates as YYYY-MM-DD."""
    return F.concat_ws(" - ", F.date_format(col_(first), "yyyy-MM-dd"),
                       F.date_format(col_(last), "yyyy-MM-dd"))


def point_geojson(lon, lat) -> Column:
    return F.to_json(F.struct(F.lit("Point").alias("type"),
                              F.array(col_(lon), col_(lat)).alias("coordinates")))


def line_geojson(from_lon, from_lat, to_lon, to_lat) -> Column:
    """GeoJSON LineString between two points, longitude first."""
    coords = F.array(F.array(col_(from_lon), col_(from_lat)),
                     F.array(col_(to_lon), col_(to_lat)))
    return F.to_json(F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")))
