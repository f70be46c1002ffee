"""Exactly-once ingestion of arriving spreadsheet files into an append-only landing table.

The binary-file stream source remembers every path it has seen in the
checkpoint (a file seen again under the same path is not read again), and the
Parquet file sink commits each micro-batch atomically, so a stop at any point,
mid-batch included, neither loses nor repeats a file's rows after restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.workbook import workbook_rows

# The binary-file source's fixed layout.
BINARY_FILE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def start_workbook_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE)
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(landing)
    )
    # Paths are kept relative to the landing folder, as a file listing names them.
    marker = landing.split(":", 1)[-1].rstrip("/") + "/"
    files = files.withColumn("path", F.substring_index("path", marker, -1))
    writer = (
        workbook_rows(files)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landing_table(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of the landing table."""
    return spark.read.parquet(table)
