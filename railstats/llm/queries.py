"""Corpus jobs over a folder of Parquet tables, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from railstats.llm.decontamination import contamination
from railstats.llm.line_dedup import remove_repeated_lines
from railstats.llm.ngram_join import similar_documents
from railstats.llm.packing import pack
from railstats.llm.paragraph_dedup import repeated_paragraphs
from railstats.llm.prefix_trie import Trie, ends_digest
from railstats.llm.quality_classifier import score_quality
from railstats.llm.quality_rules import judge
from railstats.llm.secrets import find_secrets
from railstats.llm.suffix_dedup import remove_repeated_strings
from railstats.llm.token_alignment import align_tokens
from railstats.llm.warc import archive_pages, page_records
from railstats.session import new_run_dir
from railstats.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the least id among its near-duplicates: 85 % of four-word shingles shared."""
    return similar_documents(read_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document already has."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of benchmark items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of each document and whether the quality rules keep it."""
    measured = judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measured.select("doc_id", *[f"quality.measures.{n}" for n in names],
                           "quality.base_failed", "quality.kept", "quality.broken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences of 2048 tokens."""
    pieces = pack(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document; a source is an owner and each of its documents a repository."""
    found = find_secrets(read_table(spark, data_dir, "documents").withColumn("repository", F.col("doc_id")),
                         "source", "repository")
    base = F.filter("secrets", lambda s: s["kind"] != "token")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paragraphs of each document that nearly repeat those of other documents."""
    return repeated_paragraphs(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for each document; a fifth of the labels is held out."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = score_quality(documents, labels.where(~held_out))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives, and the records that are read back from them."""
    folder = new_run_dir(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return page_records(spark, folder, payload=False).drop("target_uri")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that earlier documents have."""
    found = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def trie_nodes(trie: Trie) -> DataFrame:
    """The nodes of a conversation trie with a hash of the conversations that end at each."""
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return trie.nodes.join(ends_digest(trie.ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", nobody).alias("ends_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each text, and how usual its matches are in the corpus."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"), digest=True)
    # a group has one link, that of its last tokens
    return aligned.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), F.col("n_links").alias("n_groups"),
                          "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
