"""Repair of a star schema that was edited by hand, so that all its constraints hold again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import star
from tillroll.operators.cleaning import UNKNOWN_DESCRIPTION, flag_lines, line_revenue
from tillroll.operators.ranking import dense_line_numbers
from tillroll.runtime import materialize
from tillroll.schemas import FACT_SALES_LINE

FACT_COLUMNS = FACT_SALES_LINE.fieldNames()


def split_fact(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact's different rows: those that can be repaired, and those without an invoice or a product."""
    lines = materialize(fact.select(*FACT_COLUMNS).distinct())
    lost = F.col("invoice_no").isNull() | F.col("product_code").isNull()
    return lines.where(~lost), lines.where(lost)


def repair_fact(lines: DataFrame) -> DataFrame:
    """Derive date keys, flags and revenue anew, and give every line an id of its own.

    A line keeps an id that no other line has. Lines that share one, or have none, are numbered from the
    highest id on; they are few, and only they are numbered. A small c marks a cancellation too.
    """
    marked = lines.withColumn("_stored_no", F.col("invoice_no")).withColumn("invoice_no", F.upper("invoice_no"))
    derived = line_revenue(flag_lines(marked)).withColumn("invoice_no", F.col("_stored_no"))
    derived = derived.withColumn("date_key", star.date_key("invoice_at")).select(*FACT_COLUMNS)

    shared = lines.groupBy("sale_line_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1 or sale_line_id is null")
    shared = materialize(shared.select(F.col("sale_line_id").alias("_shared")))
    again = F.col("sale_line_id").eqNullSafe(F.col("_shared"))
    kept = derived.join(shared, again, "left_anti")
    open_ = materialize(derived.join(shared, again, "left_semi").drop("sale_line_id"))
    highest = lines.agg(F.coalesce(F.max("sale_line_id"), F.lit(0)).alias("_highest"))
    numbered = dense_line_numbers(open_, open_.columns, out="_number").crossJoin(F.broadcast(highest))
    numbered = numbered.withColumn("sale_line_id", (F.col("_highest") + F.col("_number")).cast("bigint"))
    return kept.unionByName(numbered.select(*FACT_COLUMNS))


def repair_dimensions(fact: DataFrame, dim_product: DataFrame, dim_customer: DataFrame) -> dict[str, DataFrame]:
    """The dimensions of a repaired fact: one row per key of the old dimension or the fact.

    The calendar has the dates of the fact's lines. A product described twice takes the first description
    in order of code points.
    """
    codes = fact.select("product_code", F.lit(None).cast("string").alias("product_description")).distinct()
    products = dim_product.select("product_code", "product_description").unionByName(codes)
    products = products.where("product_code is not null").groupBy("product_code")
    description = F.coalesce(F.min("product_description"), F.lit(UNKNOWN_DESCRIPTION))
    customers = dim_customer.select("customer_id").unionByName(fact.select("customer_id"))
    return {
        "dim_date": star.dim_date(fact),
        "dim_product": products.agg(description.alias("product_description")),
        "dim_customer": customers.where("customer_id is not null").distinct(),
    }


# Reference SQL (DuckDB dialect) for the tests: the repaired fact without its line ids.
WAREHOUSE_REPAIR_SQL = """
SELECT invoice_no, product_code, customer_id, CAST(strftime(invoice_at, '%Y%m%d') AS INTEGER) AS date_key, invoice_at, country,
       quantity, unit_price_gbp, CASE WHEN eligible THEN quantity * unit_price_gbp ELSE 0 END AS line_revenue_gbp,
       cancelled AS is_cancelled, quantity < 0 AND NOT cancelled AS is_return, eligible AS revenue_eligible
FROM (SELECT *, NOT cancelled AND quantity <> 0 AND unit_price_gbp > 0 AS eligible
      FROM (SELECT DISTINCT *, upper(invoice_no) LIKE 'C%' AS cancelled FROM wh_fact_line
            WHERE invoice_no IS NOT NULL AND product_code IS NOT NULL))"""
