"""Publishing the star schema as catalog tables, optionally gated on its constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import quality
from tillroll.runtime import new_run_id

STAR_NAMESPACE = "retail_analytics"
STAR_ORDER = ["dim_date", "dim_product", "dim_customer", "fact_sales_line"]


def _detail(spark: SparkSession, table: str, name: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    found = spark.sql(f"DESCRIBE FORMATTED {table}").where(F.col("col_name") == name).first()
    return found["data_type"] if found else None


def _forget(spark: SparkSession, table: str) -> None:
    """Take a table out of the catalog without touching its files."""
    if _detail(spark, table, "Type") == "MANAGED":
        raise ValueError(f"{table} owns its files, and dropping it would delete them; drop it by hand to publish")
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def _point(spark: SparkSession, table: str, path: str) -> None:
    """Let the catalog's table read from a folder, with the folder's columns; no table's files are touched."""
    columns = spark.read.parquet(path).dtypes
    if spark.catalog.tableExists(table) and spark.table(table).dtypes != columns:
        _forget(spark, table)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str) -> DataFrame:
    """Publish all tables or none, replacing earlier ones; row counts are read back.

    Every table is first written to a new folder below the warehouse. Only then does the catalog
    point to the new folders. If that fails midway, it points to the earlier ones again, and tables that
    did not exist before are taken out.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{namespace}-{new_run_id()}"
    for name, df in tables.items():
        if name == "fact_sales_line":
            # Files sorted by date key keep row-group statistics tight for date filters.
            df = df.sortWithinPartitions("date_key")
        df.write.parquet(f"{root}/{name}")
    earlier = {name: _detail(spark, f"{namespace}.{name}", "Location") for name in tables}
    try:
        for name in tables:
            _point(spark, f"{namespace}.{name}", f"{root}/{name}")
    except Exception:
        for name, path in earlier.items():
            if path:
                _point(spark, f"{namespace}.{name}", path)
            else:
                _forget(spark, f"{namespace}.{name}")
        raise
    counts = [
        spark.table(f"{namespace}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_star(spark: SparkSession, star: dict[str, DataFrame], namespace: str = STAR_NAMESPACE) -> DataFrame:
    """Publish dim_date, dim_product, dim_customer and fact_sales_line, replacing earlier content."""
    return publish_tables(spark, {name: star[name] for name in STAR_ORDER}, namespace)


class ConstraintViolation(RuntimeError):
    """Raised when a star schema breaks a constraint; nothing was published."""


def gated_publish(spark: SparkSession, star: dict[str, DataFrame], namespace: str = STAR_NAMESPACE) -> DataFrame:
    """Publish the four tables only if every constraint holds; otherwise publish nothing and raise.

    The star tables must already be materialised, so the checks and the
    published rows are the same data.
    """
    checks = quality.constraint_checks(star["dim_date"], star["dim_product"], star["dim_customer"], star["fact_sales_line"])
    violations = checks.where(F.col("violation_count") > 0).collect()
    if violations:
        listing = ", ".join(f"{r.table_name}.{r.rule}={r.violation_count}" for r in violations)
        raise ConstraintViolation("star schema not published; violations: " + listing)
    publish_star(spark, star, namespace)
    return checks
