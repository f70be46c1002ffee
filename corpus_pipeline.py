"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and all documents that the stage before it kept. All but
the last return the columns of `documents` and a row key, which tells rows apart where doc_id is null or repeated.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks
from tillroll.llm.outliers import judge_documents
from tillroll.llm.packing import pack_documents
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.shingle_join import link_similar
from tillroll.llm.storage import stored
from tillroll.llm.tokens import vocabulary_path


#: The name of a column with a number for each row. It ends in a random part, so no table has it by chance.
KEY = re.compile("row_key_[0-9a-f]{32}")


def row_key(docs: DataFrame) -> str | None:
    """The name of the column that `keyed` added."""
    return next(filter(KEY.fullmatch, docs.columns), None)


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, stored so that every later reading finds the same numbers."""
    if row_key(docs):
        return docs
    number = F.monotonically_increasing_id()
    # The upper bits count partitions. Mixed into the lower ones, they spread keys over all their remainders.
    mixed = number.bitwiseXOR((F.shiftright(number, 33) * 40_503).bitwiseAND((1 << 33) - 1))
    return stored(docs.withColumn(f"row_key_{uuid.uuid4().hex}", mixed), "keyed-documents")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    docs = keyed(docs)
    rejected = judge_documents(docs).where("not kept").select("text_id").distinct()
    return docs.join(rejected, F.xxhash64(docs["doc_id"], docs["text"]) == rejected["text_id"], "left_anti")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if no row has one."""
    docs = keyed(docs)
    key = row_key(docs)
    groups = link_similar(docs.select(F.col(key).alias("doc_id"), "text"), count_links=False)
    groups = groups.select(F.col("doc_id").alias(key), "component_id")
    # Structs compare field by field, so rows without an id come last.
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    kept = docs.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(F.min(rank)[key].alias(key))
    return docs.join(kept.select(key), key, "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long strings that occur more than once out of the texts."""
    cleaned = remove_repeats(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    docs = keyed(docs)
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    key = row_key(docs)
    leaks = find_leaks(docs.select(F.col(key).alias("doc_id"), "text"), benchmark)
    return docs.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all remaining documents into token sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`, storing what each returns."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
