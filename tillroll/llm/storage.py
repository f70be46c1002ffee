"""Intermediate tables in the shared checkpoint folder, so that a lost executor loses nothing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors share; an error where the session names none."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return folder.rstrip("/")


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back, which cuts its lineage.

    The shuffle files behind it are freed at once, so a chain of stored tables holds only one step's on disk.
    """
    spark = frame.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    with shuffles_freed(spark):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: Cells of the filter that `id_filter` builds; its size doesn't depend on the data.
FILTER_CELLS = 1 << 22


def id_filter(ids: DataFrame, column: str) -> np.ndarray:
    """A fixed-size filter that `may_contain` reads; it finds every id of the column, and few others."""
    cells = ids.select(F.pmod(F.col(column), F.lit(FILTER_CELLS)).cast("int").alias("cell")).distinct().toPandas()
    found = np.zeros(FILTER_CELLS, bool)
    found[cells["cell"].dropna().to_numpy(np.int64)] = True
    return np.packbits(found)


def may_contain(packed: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids may be in the column that the filter was built from."""
    cells = np.mod(ids, FILTER_CELLS)
    return (packed[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let every query that ends within this block free its shuffle files at once, not when memory is cleaned."""
    earlier = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, earlier)
