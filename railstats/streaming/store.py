"""Tables kept by service day, of which a batch replaces some days and publishes all of them at once.

Each day of a table has two slots.  A batch writes a changed day into the slot that
readers do not use and publishes a new index of slots last, so a reader sees the state
before the batch or after it, and never a part.  The next change of that day takes the
other slot again.  So the store holds at most two versions of a day, however many
batches it has seen, and nothing has to be cleaned up.  The index has two slots, too.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = ("name string, service_date date, slot int, written bigint, delivered_at timestamp_ntz, "
         "version bigint, batch bigint")


@dataclass(frozen=True)
class Place:
    """Where the rows in force of one day of a table lie."""

    slot: int
    written: int
    delivered_at: dt.datetime | None = None


@dataclass
class State:
    """One published state: the number of the last batch in it, and the place of each (table, day)."""

    version: int = 0
    batch: int = -1
    places: dict[tuple[str, dt.date | None], Place] = field(default_factory=dict)

    def days(self, name: str) -> dict[dt.date | None, Place]:
        return {day: place for (table, day), place in self.places.items() if table == name}


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class DayStore:
    """The tables below ``root``; ``schemas`` has the columns of each, the day not included."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, str]):
        self.spark = spark
        self.root = root
        self.schemas = schemas

    def state(self) -> State:
        """The newest published state.  An index counts once Spark has marked it as complete."""
        found = []
        for slot in (0, 1):
            path = f"{self.root}/index/{slot}"
            if _exists(self.spark, f"{path}/_SUCCESS"):
                # one row for each table and day
                found.append(self.spark.read.schema(INDEX).parquet(path).collect())
        rows = max(found, key=lambda rows: rows[0]["version"], default=None)
        if not rows:
            return State()
        return State(rows[0]["version"], rows[0]["batch"], {
            (r["name"], r["service_date"]): Place(r["slot"], r["written"], r["delivered_at"]) for r in rows})

    def begin(self, state: State, batch: int) -> State:
        """A state to be written next; it starts as the published one."""
        return State(state.version + 1, batch, dict(state.places))

    def write(self, state: State, name: str, rows: DataFrame, delivered: dict[dt.date | None, dt.datetime | None],
              gather: bool = True) -> None:
        """Replace the days of ``delivered`` in one table; a day without rows becomes empty.

        The table's rows have ``service_date``, or the only key of ``delivered`` is None and the table has no days.
        ``gather=False`` is for rows that already lie together by day, which need not be moved.
        """
        slots = {}
        for day, at in delivered.items():
            old = state.places.get((name, day))
            # a day that this batch has written already stays in its slot
            slots[day] = old.slot if old and old.written == state.version else 1 - old.slot if old else 0
            state.places[name, day] = Place(slots[day], state.version, at)
        rows = rows.withColumn("written", F.lit(state.version))
        if None in delivered:
            rows.write.mode("overwrite").parquet(f"{self.root}/{name}/slot={slots[None]}")
            return
        second = [F.lit(day) for day, slot in slots.items() if slot]
        if gather:
            rows = rows.hint("rebalance", "service_date")
        (rows.withColumn("slot", F.col("service_date").isin(*second).cast("int") if second else F.lit(0))
         .write.option("compression", "zstd").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "service_date").parquet(f"{self.root}/{name}"))

    def read(self, state: State, name: str, days=None) -> DataFrame:
        """The rows of a table in a state, of all its days or of some."""
        places = {d: p for d, p in state.days(name).items() if days is None or d in days}
        whole = None in places
        columns = self.schemas[name] if whole else f"service_date date, {self.schemas[name]}"
        if not places or not _exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], columns)
        if whole:
            return self.spark.read.schema(f"{columns}, written bigint").parquet(
                f"{self.root}/{name}/slot={places[None].slot}").drop("written")
        stored = self.spark.read.schema(f"{columns}, written bigint, slot int").parquet(f"{self.root}/{name}")
        # folders that are not in force are never opened
        chosen = F.lit(False)
        for slot in (0, 1):
            if here := [F.lit(d) for d, p in places.items() if p.slot == slot]:
                chosen = chosen | ((F.col("slot") == slot) & F.col("service_date").isin(*here))
        written = self.spark.createDataFrame([(d, p.written) for d, p in places.items()], "service_date date, written bigint")
        return stored.where(chosen).join(F.broadcast(written), ["service_date", "written"], "left_semi").drop("written", "slot")

    def publish(self, state: State) -> None:
        """Make a state the one that readers see."""
        rows = [(name, day, p.slot, p.written, p.delivered_at, state.version, state.batch)
                for (name, day), p in state.places.items()]
        self.spark.createDataFrame(rows, INDEX).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/index/{state.version % 2}")
