"""The corpus pipeline on made-up rows whose ids are repeated or missing."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

# Made-up documents; row_key only clashes with a name that the pipeline might use.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key long"


def test_one_row_of_each_group_stays(spark, tmp_path):
    pick = random.Random(4)
    plain, repeated, unnamed, leaked = (" ".join(f"w{pick.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    question = "How many of the green boats were left in the old harbour after the storm had passed?"
    rows = [(1, plain), (2, repeated), (2, repeated), (5, f"{repeated} more"), (None, unnamed), (None, f"{unnamed} more")]
    rows += [(None, f"{leaked} {question}")]
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeats, corpus_pipeline.drop_leaks):
        docs = stage(spark, docs, str(tmp_path))
    left = docs.collect()
    assert Counter(row.doc_id for row in left) == {1: 1, 2: 1, None: 1}
    assert {row.text.removesuffix(" more") for row in left} == {plain, repeated, unnamed}


def written(spark, folder, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "What is the sum of all the numbers that Mia wrote down on her first day at school?")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_a_column_named_like_the_key_changes_nothing(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text), (5, text), (None, text), (9, text + " end"), (None, "another text of its own with words"), (None, None), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.lit(1))
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((row.doc_id or 0, (row.text or "")[:7]) for row in kept) == [(0, ""), (0, "another"), (5, "word0 w"), (7, "")]


def test_whole_run(spark, tmp_path):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    rows = [(i, " ".join(pick.choices(words, k=80)), "en", "web", 0, 7) for i in range(20)]
    rows += [(20, rows[3][1], "en", "web", 0, 7), (None, rows[4][1] + " more", "en", "web", 0, None)]
    leaked = rows[5][1] + " What is the sum of all the numbers that Mia wrote down on her first day at school?"
    rows += [(21, leaked.replace(rows[5][1], " ".join(pick.choices(words, k=80))), "en", "web", 0, 7)]
    pieces = corpus_pipeline.run(spark, written(spark, tmp_path, rows))
    assert {row.doc_id for row in pieces.select("doc_id").distinct().collect()} == set(range(20))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [])).isEmpty()
