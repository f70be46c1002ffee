"""Products bought together: frequent pairs among the products of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.measures import is_purchase, safe_ratio
from tillroll.runtime import materialize

MIN_SUPPORT_PERCENT = 1


def products_bought_together(lines: DataFrame, min_support_percent: int = MIN_SUPPORT_PERCENT) -> DataFrame:
    """Pairs of products in at least `min_support_percent` of all orders, with support, confidence and lift.

    An order is an invoice with a purchase line, its products are the different codes on those lines. A pair
    can't be more frequent than either product, so rarer products are dropped before pairs are formed. With m
    products per order on average, at most 100 m / `min_support_percent` products stay, however many orders
    there are. That bounds the table of products sent to all tasks, and the pairs that one order can have.
    """
    bought = materialize(lines.where(is_purchase()).select("invoice_no", "stock_code").distinct())
    orders = bought.agg(F.count_distinct("invoice_no").alias("orders"))
    counts = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("product_orders"))
    enough = F.lit(100)
    frequent = counts.crossJoin(F.broadcast(orders)).where(
        enough * F.col("product_orders") >= min_support_percent * F.col("orders")
    )
    frequent = materialize(frequent)

    baskets = (
        bought.join(F.broadcast(frequent.select("stock_code")), "stock_code")
        .groupBy("invoice_no")
        .agg(F.array_sort(F.collect_list("stock_code")).alias("products"))
    )
    # Each product is paired with those after it; the pairs are counted where they arise.
    later = F.transform(
        "products", lambda code, i: F.struct(code.alias("product_a"), F.slice("products", i + 2, F.size("products")).alias("later"))
    )
    pairs = baskets.select(F.inline(later)).select("product_a", F.explode("later").alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))

    for side in "ab":
        one = frequent.select(F.col("stock_code").alias(f"product_{side}"), F.col("product_orders").alias(f"_{side}"), F.col("orders").alias(f"_all_{side}"))
        pairs = pairs.join(F.broadcast(one), f"product_{side}")
    return pairs.where(enough * F.col("order_count") >= min_support_percent * F.col("_all_a")).select(
        "product_a",
        "product_b",
        "order_count",
        safe_ratio("order_count", "_all_a").alias("support"),
        safe_ratio("order_count", "_a").alias("confidence_a_to_b"),
        safe_ratio("order_count", "_b").alias("confidence_b_to_a"),
        (safe_ratio("order_count", "_a") / safe_ratio("_b", "_all_a")).alias("lift"),
    )


# Reference SQL (DuckDB dialect) for the tests, reading clean_lines.
PRODUCTS_BOUGHT_TOGETHER_SQL_BODY = """
, bought AS (SELECT DISTINCT invoice_no, stock_code FROM clean_lines WHERE revenue_eligible AND quantity > 0),
orders AS (SELECT count(DISTINCT invoice_no) AS n FROM bought),
per_product AS (SELECT stock_code, count(*) AS c FROM bought GROUP BY stock_code),
pairs AS (
  SELECT x.stock_code AS product_a, y.stock_code AS product_b, count(*) AS order_count
  FROM bought x JOIN bought y ON x.invoice_no = y.invoice_no AND x.stock_code < y.stock_code GROUP BY ALL)
SELECT product_a, product_b, order_count, order_count / n AS support, order_count / a.c AS confidence_a_to_b,
       order_count / b.c AS confidence_b_to_a, (order_count / a.c) / (b.c / n) AS lift
FROM pairs, orders, per_product a, per_product b
WHERE a.stock_code = product_a AND b.stock_code = product_b AND 100 * order_count >= n"""


def _sql() -> str:
    from tillroll.operators.cleaning import with_clean_lines

    return with_clean_lines("_q AS (SELECT 1)" + PRODUCTS_BOUGHT_TOGETHER_SQL_BODY)


PRODUCTS_BOUGHT_TOGETHER_SQL = _sql()
