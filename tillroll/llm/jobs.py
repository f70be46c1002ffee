"""One job per operator: each reads its tables below a folder and returns the operator's result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    conversation_tree,
    decontamination,
    language_model,
    license_scan,
    outliers,
    packing,
    phrases,
    quality_net,
    repeats,
    shared_lines,
    shingle_join,
    toxicity,
    web_archive,
)
from tillroll.llm.tokens import vocabulary_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int, number: int) -> Column:
    """Whether a document belongs to one of several folds, dealt by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == number, F.lit(False))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return shingle_join.link_similar(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, also with other values."""
    return decontamination.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents, with their spans."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of documents, and which are kept."""
    return outliers.judge_documents(_table(spark, tables_dir, "documents")).drop("text_id")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur elsewhere."""
    cleaned = repeats.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores by a byte-level network; a fifth of the documents is held out."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_net.score_quality(documents, labels, _fold(5, 0))


def archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and conversion records of all web pages."""
    return web_archive.derive_records(_table(spark, tables_dir, "pages"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of full token sequences with an even mixture of sources."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary_path())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores by boosted trees; a third of the documents is held out."""
    documents, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return toxicity.score_toxicity(documents, labels, _fold(3, 1))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model of six sevenths of them."""
    documents, held_out = _table(spark, tables_dir, "documents"), _fold(7, 2)
    return language_model.score(documents, language_model.train(documents.where(~held_out)), held_out)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all beginnings that rebuilt conversations share."""
    return conversation_tree.prefix_tree(_table(spark, tables_dir, "conversations"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without lines that several documents share."""
    cut = shared_lines.cut_shared_lines(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
