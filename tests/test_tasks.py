"""Stops are read in tasks that are small enough to sort."""

from fixtures import stops

from railstats.sources.tables import write_table
from railstats.streaming.refresh import DeliveryRefresher


def test_tables_are_written_in_small_tasks(spark, tmp_path):
    spark.range(0, 6, 1, 6).write.parquet(str(tmp_path / "many"))
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        write_table(spark.read.parquet(str(tmp_path / "many")), str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    # each file counts as 4 MB at least
    assert len(list((tmp_path / "out").glob("part-*"))) == 3


def test_batches_are_read_in_small_tasks(spark, tmp_path):
    seen = []

    class Watched(DeliveryRefresher):
        def apply(self, batch, epoch_id=0):
            seen.append(batch.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"))

    stops(spark, {1: [("A", "", "08:00", "", "08:02")]}).write.parquet(str(tmp_path / "in"))
    Watched(spark, str(tmp_path / "store")).run(str(tmp_path / "in"))
    assert seen == ["8m"]
