"""Warehouse analyses and published tables on small made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import profiling
from tillroll.sources import catalog

FACT = (
    "invoice_no string, product_code string, customer_id long, date_key int, country string, quantity int, "
    "line_revenue_gbp decimal(18,4), revenue_eligible boolean"
)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        ("1", "A", 7, 20210105, "France", 2, Decimal(30), True),
        ("1", "B", 7, 20210105, "France", 1, Decimal(10), True),
        ("2", "A", 7, 20210310, "France", 1, Decimal(15), True),
        ("3", "B", 8, 20210311, "Spain", 1, Decimal(5), True),
        ("4", "A", None, 20210311, "Spain", -2, Decimal(-30), True),
        ("C5", "A", 8, 20210311, "Spain", -2, Decimal(-99), False),
        (None, "B", 9, 20210105, "Spain", 1, Decimal(10), True),
        ("6", "X", 9, 20991231, "Spain", 4, Decimal(40), True),
    ]
    return spark.createDataFrame(rows, FACT)


def test_table_profile(fact):
    found = [tuple(row) for row in profiling.table_profile(fact.select("invoice_no", "quantity")).collect()]
    assert found == [("invoice_no", 1, "string", 8, 2), ("quantity", 2, "int", 8, 2)]


def test_publishing_replaces_layouts_and_leaves_nothing_half_done(spark, monkeypatch):
    old = spark.range(3).select(F.col("id").alias("a"))
    new = spark.range(2).select(F.lit("x").alias("b"), F.col("id").alias("a"))
    catalog.publish_tables(spark, {"one": old}, "layouts")
    catalog.publish_tables(spark, {"one": new}, "layouts")
    assert spark.table("layouts.one").columns == ["b", "a"] and spark.table("layouts.one").count() == 2

    point = catalog._point

    def fails(session, table, path):
        if table.endswith(".two"):
            raise OSError("made-up failure")
        point(session, table, path)

    monkeypatch.setattr(catalog, "_point", fails)
    with pytest.raises(OSError):
        catalog.publish_tables(spark, {"first": old, "one": old, "two": old}, "layouts")
    assert not spark.catalog.tableExists("layouts.first") and spark.table("layouts.one").columns == ["b", "a"]
