"""Matched credits against a loop that serves them one by one."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.conftest import data_root
from tillroll.operators.credits import match_credits
from tillroll.plans import jobs

SCHEMA = (
    "invoice_no string, stock_code string, customer_id long, invoice_at timestamp_ntz, unit_price_gbp decimal(18,4), "
    "is_cancelled boolean, quantity int, revenue_eligible boolean"
)


def made_up_lines() -> list[tuple]:
    """Random purchases and returns with many ties; some lines have no customer or aren't eligible."""
    pick = random.Random(4)
    rows = []
    for _ in range(600):
        quantity = pick.choice([-7, -3, -1, 1, 2, 5])
        number = f"{'C' if quantity < 0 and pick.random() < 0.7 else ''}{pick.randint(100, 140)}"
        time = dt.datetime(2021, 5, pick.randint(1, 9))
        price = Decimal(pick.choice([0, 1, 2]))
        eligible = price > 0 and not number.startswith("C")
        rows.append((number, pick.choice("AB"), pick.choice([1, 2, 3, None]), time, price, number.startswith("C"), quantity, eligible))
    return rows


def served_one_by_one(lines) -> dict:
    sold, credits = defaultdict(list), defaultdict(int)
    for line in lines:
        if line.quantity < 0:
            credits[line.invoice_at, line.invoice_no, line.unit_price_gbp, line.customer_id, line.stock_code] -= line.quantity
        elif line.revenue_eligible:
            sold[line.customer_id, line.stock_code].append((line.invoice_at, line.quantity))
    used, found = defaultdict(int), {}
    for key in sorted(credits, key=lambda key: key[:3]):
        pair = key[3:]
        bought = sum(quantity for time, quantity in sold[pair] if time <= key[0])
        matched = min(credits[key], bought - used[pair]) if pair[0] is not None else 0
        used[pair] += matched
        found[key] = (credits[key], matched, credits[key] - matched, matched * key[2])
    return found


@pytest.mark.parametrize("source", ["made up", "sf0.001", "odd"])
def test_credits_are_served_in_order(spark, source):
    if source == "made up":
        lines = spark.createDataFrame(made_up_lines(), SCHEMA)
        found = match_credits(lines)
    else:
        folder = os.path.join(data_root(), source)
        lines, found = jobs.clean_lines(spark, folder), jobs.credit_matching(spark, folder)
    rows = found.collect()
    expected = served_one_by_one(lines.collect())
    assert len(rows) == len(expected) > 0
    assert any(row.matched_quantity for row in rows) and any(row.unmatched_quantity for row in rows)
    for row in rows:
        key = (row.invoice_at, row.invoice_no, row.unit_price_gbp, row.customer_id, row.stock_code)
        values = (row.credited_quantity, row.matched_quantity, row.unmatched_quantity, row.matched_value_gbp)
        assert values == expected[key], key


def test_no_lines_give_no_credits(spark):
    assert match_credits(spark.createDataFrame([], SCHEMA)).count() == 0
