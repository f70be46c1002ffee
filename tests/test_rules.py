"""Rules on small hand-built inputs, including the odd cases the data rarely shows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll import functions as tf
from tillroll.operators import cleaning, sales
from tillroll.operators.ranking import dense_line_numbers, exact_percentiles
from tillroll.schemas import CLEAN_LINE, RAW_SHEET


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SHEET)


def lines(spark, rows):
    """Clean lines from (invoice, code, description, qty, date, price, customer, country, c, r, e, revenue)."""
    typed = [
        (i, c, d, q, dt.datetime.fromisoformat(t), Decimal(str(p)), cu, co, ca, re, el, Decimal(str(rv)))
        for i, c, d, q, t, p, cu, co, ca, re, el, rv in rows
    ]
    return spark.createDataFrame(typed, CLEAN_LINE)


# Made-up till rows: padding, an exact copy, a cancellation, a return and a free gift.
CLEANING_SHEET = [
    ("554210", "70231.0", "PAPER  LANTERN", "6", "2021-06-14 09:15:00", "1.25", "14007.0", " france"),
    ("554210 ", "70231", " PAPER LANTERN", "6.0", "2021-06-14 09:15:00", "1.250", "14007", "France"),
    ("c554388", "70231", None, "-4", "2021-06-15 10:00:00", "1.25", "14007", "France"),
    ("554391", "81b", "Tin star", "-3", "2021-06-16 11:30:00", "0.80", None, "eire"),
    ("554400", "81B", None, "9", "2021-06-17 12:45:00", "0", "", "EIRE"),
    ("554401", "81B", "Tin star", "n/a", "2021-06-17 12:45:00", "0.80", "", "EIRE"),
]


def test_cleaning_flags_and_fills(spark):
    out = {r.invoice_no: r for r in cleaning.clean_lines(raw(spark, CLEANING_SHEET)).collect()}
    assert sorted(out) == ["554210", "554391", "554400", "C554388"]
    sold, cancelled, returned, gift = (out[i] for i in ("554210", "C554388", "554391", "554400"))
    assert (sold.stock_code, sold.country, sold.customer_id) == ("70231", "France", 14007)
    assert sold.description == "PAPER LANTERN" and sold.line_revenue_gbp == Decimal("7.5")
    assert cancelled.is_cancelled and cancelled.description == "PAPER LANTERN" and cancelled.line_revenue_gbp == 0
    assert returned.is_return and returned.stock_code == "81B" and returned.line_revenue_gbp == Decimal("-2.4")
    assert not gift.revenue_eligible and gift.description == "Tin star" and gift.country == "EIRE"


def test_missing_source_columns_are_named_in_order(spark):
    df = raw(spark, CLEANING_SHEET).drop("Quantity", "Country")
    with pytest.raises(ValueError, match="Country, Quantity"):
        cleaning.source_conform(df)


@pytest.mark.parametrize(
    "value,expected",
    [("00123.0", "00123"), ("a1.0", "A1.0"), ("12.00", "12.00"), (" 21730a ", "21730A"), (" ", None), (" x\t", "X")],
)
def test_stock_code_rule(spark, value, expected):
    assert spark.range(1).select(tf.normalize_stock_code(F.lit(value))).first()[0] == expected


@pytest.mark.parametrize(
    "value,expected",
    [
        (" united   kingdom ", "United Kingdom"),
        ("guinea-bissau", "Guinea-Bissau"),
        ("côte d'ivoire", "Côte D'Ivoire"),
        ("RSA", "Rsa"),
        ("eire", "EIRE"),
        ("usa ", "USA"),
        ("\t", ""),
    ],
)
def test_country_rule(spark, value, expected):
    assert spark.range(1).select(tf.normalize_country(F.lit(value))).first()[0] == expected


@pytest.mark.parametrize(
    "value,quantity,customer",
    [("12", 12, 12), ("12.0", 12, 12), (" -3 ", -3, -3), ("1.5", None, None), ("n/a", None, None), ("", None, None),
     ("NaN", None, None), ("17850.0", 17850, 17850), ("99999999999", None, 99999999999)],
)
def test_integral_parsing(spark, value, quantity, customer):
    row = spark.range(1).select(tf.parse_quantity(F.lit(value)), tf.parse_customer_id(F.lit(value))).first()
    assert (row[0], row[1]) == (quantity, customer)


@pytest.mark.parametrize(
    "value,price",
    [("2.10", "2.1000"), ("1.23445", "1.2345"), ("-1.50", "-1.5000"), ("NaN", None), ("1,25", None), ("£2.10", None), ("", None)],
)
def test_price_parsing(spark, value, price):
    got = spark.range(1).select(tf.parse_unit_price(F.lit(value))).first()[0]
    assert got == (Decimal(price) if price else None)


@pytest.mark.parametrize(
    "value,expected",
    [("2021-03-01 11:59:00", "2021-03-01T11:59:00"), ("2021-03-01T11:59", "2021-03-01T11:59:00"),
     ("2021-03-01", "2021-03-01T00:00:00"), ("unknown", None), ("15/03/2021 15:42", None), ("2021-02-30 10:00:00", None)],
)
def test_timestamp_parsing(spark, value, expected):
    got = spark.range(1).select(tf.parse_invoice_at(F.lit(value))).first()[0]
    assert (got.isoformat() if got else None) == expected


# Made-up clean lines. Metrics trust the stored flags: invoice 904 is marked cancelled without the prefix.
MARKET_LINES = [
    ("901", "KITE", "Kite", 3, "2021-04-10", 8, 71, "Norway", False, False, True, 24),
    ("901", "BELL", "Bell", 10, "2021-04-10", 2, 71, "Norway", False, False, True, 20),
    ("902", "KITE", "Kite", 1, "2021-05-02", 8, 71, "Norway", False, False, True, 8),
    ("903", "BELL", "Bell", 6, "2021-05-20", 2, 72, "Malta", False, False, True, 12),
    ("904", "KITE", "Kite", 9, "2021-06-01", 8, 73, "Malta", True, False, False, 0),
    ("905", "BELL", "Bell", -5, "2021-07-01", 2, 74, "Chile", False, True, True, -10),
]


def test_returns_and_cancellations(spark):
    df = lines(spark, MARKET_LINES)
    eligible = sales.eligible_sales(df)
    stats = sales.order_value_stats(eligible).first()
    assert stats.revenue_gbp == 54 and stats.orders == 3 and stats.average_order_value_gbp == pytest.approx(18)
    assert stats.median_order_net_revenue_gbp == 12
    repeat = sales.repeat_customer_stats(eligible).first()
    assert (repeat.identified_purchasing_customers, repeat.repeat_customers, repeat.repeat_customer_share) == (2, 1, 0.5)
    products = {r.product_code: (r.revenue_gbp, r.invoice_count) for r in sales.product_performance(eligible).collect()}
    assert products == {"KITE": (32, 2), "BELL": (22, 2)}
    countries = {r.country: r.customer_count for r in sales.country_performance(eligible).collect()}
    assert countries == {"Norway": 1, "Malta": 1, "Chile": 0}
    months = {r.month.isoformat(): r.order_count for r in sales.monthly_kpis(eligible).collect()}
    assert months == {"2021-04-01": 1, "2021-05-01": 2, "2021-07-01": 0}


def test_line_numbers_are_dense_and_repeatable(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    first = dense_line_numbers(df, ["a", "b"], buckets=16)
    ids = sorted(r.line_no for r in first.collect())
    assert ids == list(range(1, 1001))
    again = dense_line_numbers(df.repartition(5), ["a", "b"], buckets=16)
    assert sorted(first.collect()) == sorted(again.collect())


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "x double")
    row = exact_percentiles(df, "x", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).first()
    assert row.p50 == 3 and row.p90 == pytest.approx(7.6) and row.p99 == pytest.approx(9.76)
