"""Feed-specific rule data.

The cleaning steps are generic; the dates, thresholds and name rules that only
make sense for one feed live here so that the same operators serve any
timetabled network.  ``DEFAULT_RULES`` is the preset for the Hungarian feed
the library was written for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _expand(ranges):
    out = []
    for item in ranges:
        if isinstance(item, tuple):
            out.extend(range(item[0], item[1] + 1))
        else:
            out.append(item)
    return tuple(out)


# Train class rules, lowest priority first: a label takes the class of the last
# rule whose text it contains, compared without regard to case.
CLASS_RULES = (
    "Vonatpótló autóbusz",
    "Személyvonat",
    "InterCity",
    "InterRégió",
    "Railjet",
    "Railjet xpress",
    "Gyorsvonat",
    "TramTrain",
    "Expresszvonat",
    "Sebesvonat",
    "EuroCity",
    "EuRegio",
    "EuroNight",
    "Night Jet",
    "Interregional",
    "International",
)

# Class given to a label that matches no rule ("other").
DEFAULT_CLASS = "Egyéb"

# Train numbers whose class is forced to InterCity whatever their label says.
INTERCITY_NUMBERS = _expand(
    [826, 829, (900, 909), (913, 916), 918, 919, (921, 929), 934, 937, 938,
     (950, 959), 963, 964, 966, 967]
)

# Upper edges of the right-closed delay bands, in minutes, and their names.
BAND_EDGES = (0, 5, 10, 15, 20, 30, 45, 60)
BAND_NAMES = ("-0", "1-5", "6-10", "11-15", "16-20", "21-30", "31-45", "46-60", "61-")
# Column names of the bands in wide reports, in the same order.
BAND_COLUMNS = ("b_0", "b_1_5", "b_6_10", "b_11_15", "b_16_20", "b_21_30",
                "b_31_45", "b_46_60", "b_61")


@dataclass(frozen=True)
class FeedRules:
    """Repairs and thresholds applied while cleaning one feed."""

    # Days on which stations that lack a distance marker on any day are dropped.
    foreign_rule_dates: tuple = (dt.date(2025, 7, 7),)
    # Actual dwell in [-dwell_mask_floor, 0) minutes is impossible and masked.
    dwell_mask_floor: int = 720
    # A duration below this many minutes has crossed midnight: add a day.
    wrap_threshold: int = -720
    # Second, listed repair of cumulative actual minutes.
    override_threshold: int = -600
    # Date suffixes ", YYYY.MM.DD." removed from names, for these days.
    suffix_first: dt.date = dt.date(2025, 6, 11)
    suffix_last: dt.date = dt.date(2025, 6, 20)
    # Service days whose titles carry line codes such as S10 or IR1.
    line_code_first: dt.date = dt.date(2025, 6, 11)
    line_code_last: dt.date = dt.date(2025, 6, 20)
    line_code_prefixes: tuple = ("S", "Z", "G", "IR")
    # Literal rewrites applied to cleaned names, in order.
    name_rewrites: tuple = (("TramTrain 1", "TramTrain"),)
    class_rules: tuple = CLASS_RULES
    default_class: str = DEFAULT_CLASS
    class_overrides: tuple = field(
        default_factory=lambda: tuple((n, "InterCity") for n in INTERCITY_NUMBERS)
    )


DEFAULT_RULES = FeedRules()
