"""Benchmark decontamination: documents that repeat passages of benchmark items.

A document is contaminated where it repeats ``window`` consecutive words of an
item.  Fingerprints come from winnowing: of the shorter word grams inside each
window, the one with the least hash.  Equal windows have equal fingerprints, so
joining the fingerprints of documents and items misses no repeated window, and
only about a third of all positions take part.  Each hit is then extended to the
windows around it, which are compared whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railstats.llm.quality_rules import bind
from railstats.session import broadcast_if_small

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters that are neither letters nor digits, and capitals, which are folded before.
_BREAKS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))


def words_of(text: Column) -> Column:
    """Words in lower case: runs of ASCII letters, digits and other Unicode characters."""
    folded = F.btrim(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), F.lit(_BREAKS))
    return bind(folded, lambda t: F.when(t == "", F.array().cast("array<string>"))
                .otherwise(F.split(t, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")))


def _grams(hashes: Column, size: int) -> Column:
    """A hash of each ``size`` consecutive elements; none if there are fewer."""
    return F.when(F.size(hashes) < size, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(hashes) - size),
                    lambda i: F.xxhash64(F.lit(size), *[F.get(hashes, i + k) for k in range(size)])))


def _fingerprints(hashes: Column, window: int) -> Column:
    """Structs ``(mark, at, size, windows)``: the windows from word ``at`` on that share one mark.

    The mark is the least hash of the grams in a window.  A new one begins where a
    smaller hash enters or the old one leaves, so at most ``span`` windows share it.
    """
    gram = window // 2 + 1
    span = window - gram + 1

    def choose(grams: Column) -> Column:
        count = F.size(grams) - span + 1
        least = F.transform(F.sequence(F.lit(0), count - 1),
                            lambda i: F.least(*[F.get(grams, i + k) for k in range(span)]))
        # two overlapping grams cover a window
        whole = lambda i: F.xxhash64(F.get(grams, i), F.get(grams, i + span - 1))

        def marks(m: Column) -> Column:
            first = F.filter(F.sequence(F.lit(0), F.size(m) - 1), lambda i: (i == 0)
                             | (F.get(m, i) != F.get(m, i - 1)) | (F.get(grams, i - 1) == F.get(m, i - 1)))
            return F.transform(first, lambda i: F.struct(
                F.get(m, i).alias("mark"), i.alias("at"), F.lit(window).alias("size"),
                F.transform(F.sequence(i, F.least(i + span, F.size(m)) - 1), whole).alias("windows")))

        return bind(least, marks)

    return F.when(F.size(hashes) >= window, bind(_grams(hashes, gram), choose))


def _short(hashes: Column, size: int) -> Column:
    """Like ``_fingerprints`` for items of ``size`` words: each window is its own mark."""
    return F.transform(_grams(hashes, size), lambda g, i: F.struct(
        g.alias("mark"), i.alias("at"), F.lit(size).alias("size"), F.array(g).alias("windows")))


def _marks(hashes: Column, window: int, short: list[int]) -> Column:
    none = F.array().cast("array<struct<mark:bigint,at:int,size:int,windows:array<bigint>>>")
    return bind(hashes, lambda h: F.concat(
        F.coalesce(_fingerprints(h, window), none), *[_short(h, size) for size in short]))


def _hashes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _covered(spans: Column) -> Column:
    """How many words lie in sorted spans ``(at, size)``, which may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(state: Column, span: Column) -> Column:
        end = F.greatest(state["end"], span["at"] + span["size"])
        return F.struct(end.alias("end"), (state["total"] + end - F.greatest(state["end"], span["at"])).alias("total"))

    return F.aggregate(spans, start, add, lambda state: state["total"].cast("long"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, id: str = "doc_id",
                  text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(id, n_words, n_hit, items)``: the words of each document that repeat benchmark items.

    A word is hit when it lies in ``window`` consecutive words of an item; an item
    of fewer words, but not none, counts as a whole.  ``items`` are the ids, as
    sorted strings, of the items with a window in the document.  Null and empty
    texts have no words, and items without words or without an id match nothing.
    Hits belong to ids: rows that share one, a null id among them, share theirs.
    """
    items = benchmark.select(benchmark[item_id].cast("string").alias("item"),
                             _hashes(benchmark[item_text]).alias("words")).where("item is not null")
    # at most window - 1 different lengths
    short = [n for n, in items.select(F.size("words")).distinct().where(F.col("size(words)").between(1, window - 1)).collect()]
    sized = F.when(F.size("words") < window, F.size("words")).otherwise(window)
    marked = items.select("item", sized.alias("own"), F.explode(_marks(F.col("words"), window, short)).alias("m"))
    marked = marked.where("m.size = own").select(
        F.col("m.mark").alias("mark"), F.col("m.size").alias("size"), "item", F.col("m.windows").alias("wanted")).distinct()

    found = documents.select(documents[id].alias("id"), F.explode(_marks(_hashes(documents[text]), window, short)).alias("m"))
    found = found.select("id", F.col("m.mark").alias("mark"), F.col("m.size").alias("size"), F.col("m.at").alias("at"),
                         F.col("m.windows").alias("windows"))
    hits = found.join(broadcast_if_small(marked), ["mark", "size"]).where(F.arrays_overlap("windows", "wanted"))
    same = F.filter(F.transform("windows", lambda w, i: F.when(
        F.array_contains("wanted", w), F.struct((F.col("at") + i).alias("at"), F.col("size").alias("size")))),
        lambda span: span.isNotNull())
    per_document = hits.select("id", "item", F.explode(same).alias("span")).groupBy("id").agg(
        F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))

    counted = documents.select(documents[id].alias("own_id"), F.size(words_of(documents[text])).cast("long").alias("n_words"))
    return counted.join(per_document, F.col("own_id").eqNullSafe(F.col("id")), "left").select(
        F.col("own_id").alias(id), "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
