"""The repaired warehouse: derived values against SQL, and the rules for line ids."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duck_connection, rows_of_duck, rows_of_spark
from tests.conftest import data_root
from tillroll.operators.repair import WAREHOUSE_REPAIR_SQL
from tillroll.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repaired_fact(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    con = duck_connection(tables_dir)
    fact = jobs.warehouse_repair(spark, tables_dir)
    assert_same_rows(rows_of_spark(fact.drop("sale_line_id")), rows_of_duck(con, WAREHOUSE_REPAIR_SQL))
    ids = [row[0] for row in fact.select("sale_line_id").collect()]
    stored = con.execute(
        "SELECT sale_line_id FROM (SELECT DISTINCT * FROM wh_fact_line WHERE invoice_no IS NOT NULL AND product_code IS NOT NULL)"
        " GROUP BY ALL HAVING count(*) = 1"
    )
    assert len(ids) == len(set(ids)) and {row[0] for row in stored.fetchall()} <= set(ids)
