"""Document quality rules: one table of thresholds, one Spark projection.

Every rule bounds one measured ratio of a text: its length, symbols,
exclamation marks, stop words or repeated lines.  The table compiles into plain
column expressions, so a whole corpus is judged in a single pass without a
shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on was be with as by this are from at or an not "
    "der die und den das von zu mit ist im dem nicht ein eine auf für des sich auch "
    "de la le et les des est en un une que dans qui pour pas sur du au "
    "el los las por con una para del se al lo como su y es"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= metric <= high``; a missing bound is open."""

    name: str
    metric: str
    low: float | None = None
    high: float | None = None


#: The ratios are per word, per line or per character, as ``measures`` defines them.
DEFAULT_RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 14.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("exclamations", "exclamations_per_word", high=0.1),
    Rule("stop_words", "stop_word_ratio", low=0.02),
    Rule("repeated_lines", "repeated_line_ratio", high=0.6),
)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of characters that are neither a space nor an ASCII control space."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return bind(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>"))
                .otherwise(F.split(t, r"[ \x09-\x0D]+")))


def count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(words: Column, size: int) -> Column:
    """Words inside ``size``-word windows whose content occurs twice or more in the text.

    Windows are sorted by content, so equal ones are neighbours; the places of
    the repeated ones are sorted again and their union is measured.  The work
    is n log n in the words of the text.
    """
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.when(
            i + 1 < F.size(places), F.least(F.lit(size), F.get(places, i + 1) - p)).otherwise(size))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(windows: Column) -> Column:
        same = lambda i, j: F.get(windows, i)["h"] == F.get(windows, j)["h"]
        hit = F.filter(windows, lambda w, i: F.coalesce(same(i, i - 1), F.lit(False))
                       | F.coalesce(same(i, i + 1), F.lit(False)))
        return bind(F.sort_array(F.transform(hit, lambda w: w["at"])), covered)

    def windows_of(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return F.transform(starts, lambda i: F.struct(
            F.xxhash64(*[F.get(w, i + k) for k in range(size)]).alias("h"), i.alias("at")))

    return F.when(F.size(words) < size, 0).otherwise(
        bind(F.sort_array(windows_of(words)), repeated))


def _line_counts(text: Column) -> Column:
    """(lines with a word, those equal to an earlier line)."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return bind(lines, lambda x: F.struct(
        F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))


def measures(text: Column) -> Column:
    """A struct of counts and ratios of one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    counts = F.struct(
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        count_of(text, "!").cast("long").alias("n_exclamations"),
        _line_counts(text).alias("lines"),
        bind(words_of(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*dict.fromkeys(STOP_WORDS)))).alias("n_stop"),
            _repeated_words(w, 3).cast("long").alias("n_repeat_words"))).alias("words"),
    )

    def ratios(c: Column) -> Column:
        n = F.greatest(c["words"]["n_words"], F.lit(1))
        return F.struct(
            c["words"]["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["repeated"].cast("long").alias("n_dup_lines"),
            c["words"]["n_repeat_words"].alias("n_repeat_words"),
            (c["word_chars"] / n).alias("mean_word_chars"),
            (c["n_symbols"] / n).alias("symbols_per_word"),
            (c["n_exclamations"] / n).alias("exclamations_per_word"),
            (c["words"]["n_stop"] / n).alias("stop_word_ratio"),
            (c["lines"]["repeated"] / F.greatest(c["lines"]["lines"], F.lit(1))).alias("repeated_line_ratio"),
        )

    return bind(counts, ratios)


def broken_rules(measured: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """Names of the rules that a text breaks, in the order of the table."""
    def broken(rule: Rule) -> Column:
        value, fails = measured[rule.metric], F.lit(False)
        if rule.low is not None:
            fails = fails | (value < rule.low)
        if rule.high is not None:
            fails = fails | (value > rule.high)
        return F.when(fails, F.lit(rule.name))

    return F.array_compact(F.array(*[broken(rule) for rule in rules]))


def judge(documents: DataFrame, text: str = "text", min_words: int = 50,
          max_repeated_percent: int = 50, rules: tuple[Rule, ...] = DEFAULT_RULES,
          result: str = "quality") -> DataFrame:
    """Add the struct ``result``: all measures, ``base_failed``, ``broken`` and ``kept``.

    ``base_failed`` marks texts of under ``min_words`` words and those of which
    over ``max_repeated_percent`` percent of the words repeat.  ``kept`` is true
    when that and every rule pass.  Null and empty texts have no words, so they
    fail.  Repeated rows are judged alike; other columns pass through, and a
    column that is already called ``result`` is replaced.
    """
    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (
            100 * m["n_repeat_words"] > max_repeated_percent * m["n_words"])
        broken = broken_rules(m, rules)
        return F.struct(m.alias("measures"), failed.alias("base_failed"), broken.alias("broken"),
                        (~failed & (F.size(broken) == 0)).alias("kept"))

    return documents.withColumn(result, bind(measures(documents[text]), verdict))
