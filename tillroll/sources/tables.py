"""Reading the input tables of a dataset folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import require_source_columns

RAW_SHEET_TABLE = "invoice_sheet"
WAREHOUSE_TABLES = ("wh_fact_line", "wh_dim_date", "wh_dim_product", "wh_dim_customer")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice sheet with the columns it has, every one as text.

    Raises ``ValueError`` naming the missing source columns.
    """
    raw = read_table(spark, tables_dir, RAW_SHEET_TABLE)
    require_source_columns(raw)
    return raw.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in raw.columns])


def read_warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The loaded warehouse star, keyed by star table name (without the ``wh_`` prefix)."""
    return {name[3:]: read_table(spark, tables_dir, name) for name in WAREHOUSE_TABLES}

