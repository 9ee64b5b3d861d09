import time

from pyspark.sql import functions as F

from railstats.session import materialize
from railstats.sources.tables import write_table


def shuffle_files(spark) -> int:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return disk.getAllFiles().mkString("\n").count("/shuffle_")


def settled(spark, most: int) -> bool:
    """Whether no more than so many shuffle files are left; they are deleted in the background."""
    for _ in range(50):
        if shuffle_files(spark) <= most:
            return True
        time.sleep(0.2)
    return False


def test_stored_results_keep_no_shuffle_files(spark, tmp_path):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    before = shuffle_files(spark)
    kept = materialize(counts)
    assert settled(spark, before)
    write_table(counts, str(tmp_path / "counts"))
    assert settled(spark, before)
    assert kept.agg(F.sum("count")).first()[0] == 1000
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 10
