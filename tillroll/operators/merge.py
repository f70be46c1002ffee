"""Merging a new export into a loaded star schema: only lines and keys that the star lacks are added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import star
from tillroll.operators.cleaning import with_clean_lines
from tillroll.operators.ranking import dense_line_numbers
from tillroll.runtime import materialize

#: Lines with equal values here are copies of each other; all other columns but the id follow from these.
LINE_COLUMNS = ["invoice_no", "product_code", "customer_id", "invoice_at", "country", "quantity", "unit_price_gbp"]
DERIVED_COLUMNS = [c for c in star.FACT_COLUMNS if c not in LINE_COLUMNS and c != "sale_line_id"]


def _same_period(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """The fact's lines within the time that the export covers, so that older files are not read."""
    first, last = lines.agg(F.min("invoice_at").cast("string"), F.max("invoice_at").cast("string")).first()
    if first is None:
        return fact.where(F.col("invoice_at").isNull())
    period = F.col("invoice_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"))
    return fact.where(period | F.col("invoice_at").isNull())


def added_lines(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """The clean lines that the fact has no or too few copies of, as fact lines with new ids.

    Copies are counted, not paired, so a line repeated any number of times is one row of the shuffle. Ids
    go on from the fact's highest, and depend on the lines' values only, not on their order.
    """
    export = lines.withColumnRenamed("stock_code", "product_code").withColumn("date_key", star.date_key("invoice_at"))
    export = export.select(*LINE_COLUMNS, F.struct(*DERIVED_COLUMNS).alias("_derived"), F.lit(1).alias("_copies"))
    loaded = _same_period(fact, lines).select(*LINE_COLUMNS, F.lit(-1).alias("_copies"))
    counted = export.unionByName(loaded, allowMissingColumns=True).groupBy(*LINE_COLUMNS)
    surplus = counted.agg(F.max("_derived").alias("_derived"), F.sum("_copies").alias("_surplus")).where("_surplus > 0")
    copies = surplus.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_surplus")))
    added = materialize(copies.select(*LINE_COLUMNS, "_derived.*"))
    highest = fact.agg(F.coalesce(F.max("sale_line_id"), F.lit(0)).alias("_highest"))
    numbered = dense_line_numbers(added, added.columns, out="_number").crossJoin(F.broadcast(highest))
    numbered = numbered.withColumn("sale_line_id", (F.col("_highest") + F.col("_number")).cast("bigint"))
    return numbered.select(*star.FACT_COLUMNS)


def merged_dimension(dimension: DataFrame, key: str, added: DataFrame, export: DataFrame) -> DataFrame:
    """The dimension as it is, and the export's row for each key of an added line that it lacks."""
    lacking = added.where(F.col(key).isNotNull()).select(key).distinct().join(dimension, key, "left_anti")
    return dimension.unionByName(export.join(lacking, key, "left_semi").select(*dimension.columns))


# Reference SQL (DuckDB dialect) for the tests: the merged fact without its line ids.
WAREHOUSE_MERGE_SQL = with_clean_lines(
    """_q AS (SELECT 1),
export AS (
  SELECT invoice_no, stock_code AS product_code, customer_id, CAST(strftime(invoice_at, '%Y%m%d') AS INTEGER) AS date_key, invoice_at,
         country, quantity, unit_price_gbp, line_revenue_gbp, is_cancelled, is_return, revenue_eligible FROM clean_lines),
both_sides AS (SELECT *, 'old' AS side FROM (SELECT * EXCLUDE (sale_line_id) FROM wh_fact_line)
               UNION ALL BY NAME SELECT *, 'new' AS side FROM export),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_no, product_code, customer_id, invoice_at, country, quantity, unit_price_gbp, side) AS copy,
         count(*) FILTER (side = 'old') OVER (
           PARTITION BY invoice_no, product_code, customer_id, invoice_at, country, quantity, unit_price_gbp) AS loaded
  FROM both_sides)
SELECT invoice_no, product_code, customer_id, date_key, invoice_at, country, quantity, unit_price_gbp, line_revenue_gbp,
       is_cancelled, is_return, revenue_eligible
FROM numbered WHERE side = 'old' OR copy > loaded"""
)
