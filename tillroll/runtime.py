"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Jobs never use a machine-local temporary folder. Intermediate results that must
survive executor loss, or that several actions reuse, are written under the
folder the cluster names in ``spark.checkpoint.dir`` (read from the session).
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def require_checkpoint_root(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate or output "
            "data need a shared folder every executor can reach"
        )
    return root


def output_root(spark: SparkSession) -> str:
    """Where jobs without an explicit target write: ``tillroll.output.dir`` or the checkpoint folder."""
    explicit = spark.conf.get("tillroll.output.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return require_checkpoint_root(spark).rstrip("/") + "/tillroll-output"


def new_run_id() -> str:
    """A sortable, unique run identifier (UTC time plus a random suffix)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a result to a new folder, by default in the shared checkpoint folder, and read it back.

    That cuts its lineage, so a lost executor costs no earlier work, and readers fetch only the columns they need.
    """
    path = path or f"{require_checkpoint_root(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
