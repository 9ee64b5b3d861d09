"""A training corpus from raw documents: filter, deduplicate, decontaminate, pack.

``run`` applies the stages in order.  Each stage's result is written as Parquet
and read again before the next one, so a lost executor never repeats earlier
stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstats.llm.decontamination import contamination
from railstats.llm.line_dedup import remove_repeated_lines
from railstats.llm.ngram_join import similar_documents
from railstats.llm.packing import pack
from railstats.llm.quality_rules import judge
from railstats.llm.queries import tokenizer_file
from railstats.session import materialize, new_run_dir, row_count_at_most
from railstats.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule.

    Null and empty texts have no words and go.  Repeated rows and null ids are judged like any row.
    """
    judged = judge(docs, result="_quality")
    return judged.where("_quality.kept").select(*docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop runs of lines that occur earlier, and documents of which nothing else is left.

    Null and empty texts, rows with a null id and repeated rows stay.
    """
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    cleaned = remove_repeated_lines(rows, carry="row").where("n_lines_removed = 0 or text rlike '[^\\\\s]'")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the least id, of each group of near-duplicates.

    Of repeated rows one stays.  Null and empty texts resemble nothing and stay, and so do rows with a null id.
    """
    copies = similar_documents(docs).where("component_id != doc_id").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if row_count_at_most(repeated, 0):
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
        kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).distinct())


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat passages of the benchmark.

    Null and empty texts have no passages and stay, and so do rows with a null id.
    """
    found = contamination(docs, read_table(spark, data_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the remaining documents into training sequences of 2048 tokens; a null or empty text is one end token."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
