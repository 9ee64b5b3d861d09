"""Secrets in texts, told apart from widely copied examples by who owns them.

Each text is scanned for assigned passwords, access keys and hexadecimal keys,
and for other random-looking tokens.  How many owners and repositories hold a
value is then counted over the whole corpus.  A token that only one owner has
is reported as a likely live credential; one that many have is an example.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railstats.session import materialize


def _any_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


#: (kind, pattern, group that holds the value, least length of the value), in reporting order.
KINDS = (
    ("assign", re.compile(
        "(" + "|".join(map(_any_case, ("password", "passwd", "secret", "token", "api_?key")))
        + r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
#: Other tokens: long, of letters of both cases and digits, and close to random.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")
MIN_BITS = 3.5

_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()),
                             ("kind", pa.string()), ("value", pa.string())]))


def looks_random(value: str) -> bool:
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(s * math.log2(s) for s in shares) >= MIN_BITS


def spans(text: str) -> list[dict]:
    """Every base match and every further token that overlaps none, in order."""
    found = []
    for rank, (kind, pattern, group, least) in enumerate(KINDS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                found.append({"start": m.start(), "rank": rank, "end": m.end(), "kind": kind, "value": m[group]})
    taken = [(f["start"], f["end"]) for f in found]
    for m in TOKEN.finditer(text):
        if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken):
            found.append({"start": m.start(), "rank": len(KINDS), "end": m.end(), "kind": "token", "value": m[0]})
    return sorted(found, key=lambda f: (f["start"], f["rank"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # values leave the task only as digests
        found = [spans(t.as_py() or "") for t in batch["text"]]
        found = pa.array([[f | {"value": sha256(f["value"].encode()).hexdigest()} for f in fs] for fs in found], _FOUND)
        yield pa.RecordBatch.from_arrays([batch["id"], batch["owner"], batch["repository"], found],
                                         ["id", "owner", "repository", "found"])


def find_secrets(documents: DataFrame, owner: str, repository: str, id: str = "doc_id",
                 text: str = "text", max_owners: int = 1) -> DataFrame:
    """``(id, secrets)``: the secrets of each text, in order of position.

    A secret is a struct of ``start``, ``end`` (code points, end exclusive),
    ``kind``, ``owners`` and ``repositories`` (how many hold its value, nulls as
    one) and ``live``, which is true up to ``max_owners`` owners.  Matches of the
    fixed patterns are always reported, further tokens only when live.  Null and
    empty texts have none.  Every input row gives one output row.
    """
    kind = lambda name: documents.schema[name].dataType.simpleString()
    rows = documents.select(documents[id].alias("id"), documents[text].alias("text"),
                            documents[owner].alias("owner"), documents[repository].alias("repository"))
    scanned = rows.mapInArrow(_scan, f"id {kind(id)}, owner {kind(owner)}, repository {kind(repository)}, "
                              "found array<struct<start:long,rank:int,end:long,kind:string,value:string>>")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    each = scanned.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("s")).withColumn(
        "hash", F.col("s.value"))
    holders = each.select("hash", F.struct("owner").alias("owner"), F.struct("repository").alias("repository")).distinct()
    # a much-copied value is counted by owner first, so none gathers in one task
    by_owner = holders.groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
    counts = by_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    told = each.join(counts, "hash").withColumn("live", F.col("owners") <= max_owners).where(
        F.col("live") | (F.col("s.rank") < len(KINDS)))
    secrets = told.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "s.start", "s.rank", "s.end", "s.kind", "owners", "repositories", "live"))).alias("secrets"))
    empty = F.array().cast(secrets.schema["secrets"].dataType)
    return scanned.join(secrets, "row", "left").select(F.col("id").alias(id), F.coalesce("secrets", empty).alias("secrets"))
