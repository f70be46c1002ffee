"""Merging an export into the warehouse: the fact against SQL, ids, dimensions and a second merge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tests.conftest import data_root
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.merge import WAREHOUSE_MERGE_SQL
from tillroll.plans.batch import merge_into, warehouse_merge
from tillroll.runtime import materialize
from tillroll.sources.tables import read_raw_sheet, read_warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_fact(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    fact = warehouse_merge(spark, tables_dir)
    assert_same_rows(rows_of_spark(fact.drop("sale_line_id")), rows_of_duck(duck_connection(tables_dir), WAREHOUSE_MERGE_SQL))


def test_loaded_rows_stay_and_a_second_merge_adds_nothing(spark, small_dir):
    star = read_warehouse(spark, small_dir)
    lines = materialize(clean_lines(read_raw_sheet(spark, small_dir)))
    first, dims = merge_into(star, lines.where(F.pmod(F.xxhash64("invoice_no"), F.lit(2)) == 0))
    loaded = star["fact_line"].select(first.columns)
    assert loaded.exceptAll(first).count() == 0
    added = materialize(first.exceptAll(loaded))
    ids = added.agg(F.count("*"), F.count_distinct("sale_line_id"), F.min("sale_line_id")).first()
    assert ids[0] == ids[1] > 0 and ids[2] > loaded.agg(F.max("sale_line_id")).first()[0]
    for name, key in (("dim_date", "date_key"), ("dim_product", "product_code"), ("dim_customer", "customer_id")):
        assert star[name].exceptAll(dims[name]).count() == 0
        assert added.where(f"{key} is not null").join(dims[name], key, "left_anti").count() == 0
    merged = {"fact_line": materialize(first), **{name: materialize(table) for name, table in dims.items()}}
    second, same = merge_into(merged, lines)
    third, _ = merge_into({"fact_line": materialize(second), **same}, lines.orderBy(F.rand(3)))
    assert second.count() > first.count() and third.count() == second.count()
    assert same["dim_customer"].count() == same["dim_customer"].distinct().count()
