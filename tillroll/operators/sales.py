"""Sales metrics over clean lines: orders, months, products, countries, leaders.

Metrics trust the stored flags they are given. Every aggregate is an ordinary
``groupBy`` whose partial aggregation runs map-side, and distinct counts are
planned per (group, value) first, so a country or product carrying a third of
all lines spreads over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.measures import is_purchase, money_sum, month_start, purchase_customer, purchase_invoice, safe_ratio
from tillroll.operators.ranking import percentile_bounds
from tillroll.schemas import CLEAN_COLUMNS


def eligible_sales(lines: DataFrame) -> DataFrame:
    """Revenue-eligible lines with their month and a purchase marker."""
    return lines.where(F.col("revenue_eligible")).select(
        *CLEAN_COLUMNS, month_start("invoice_at").alias("month"), is_purchase().alias("is_purchase")
    )


def invoice_rollup(sales: DataFrame) -> DataFrame:
    """One row per invoice with a purchase line: order time, customer, net revenue.

    The customer is that of the least (invoice_at, customer_id) among purchase
    lines with a customer. Net revenue includes the invoice's returns.
    """
    known = is_purchase() & F.col("customer_id").isNotNull()
    rolled = sales.groupBy("invoice_no").agg(
        F.min(F.when(is_purchase(), F.col("invoice_at"))).alias("order_date"),
        F.min(F.when(known, F.struct("invoice_at", "customer_id"))).alias("_first"),
        money_sum("line_revenue_gbp").alias("net_revenue_gbp"),
    )
    return rolled.where(F.col("order_date").isNotNull()).select(
        "invoice_no", "order_date", F.col("_first.customer_id").alias("customer_id"), "net_revenue_gbp"
    )


def monthly_kpis(sales: DataFrame) -> DataFrame:
    """Per month with eligible lines: revenue, lines, orders (in their first purchase month), AOV.

    Lines are summed per invoice and month first. An invoice then gives its sums to their months, and itself
    to the month of its first purchase, so that one reading of the lines serves both.
    """
    per_invoice = sales.groupBy("invoice_no", month_start("invoice_at").alias("month")).agg(
        money_sum("line_revenue_gbp").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max(is_purchase()).alias("bought"),
    )
    first = F.min(F.when(F.col("bought"), F.col("month"))).alias("first")
    months = per_invoice.groupBy("invoice_no").agg(first, F.collect_list(F.struct("month", "revenue", "lines")).alias("months"))
    months = months.select("first", F.inline("months"))
    return (
        months.groupBy("month")
        .agg(
            money_sum("revenue").alias("revenue_gbp"),
            F.sum("lines").alias("line_count"),
            F.count_if(F.col("month") == F.col("first")).alias("order_count"),
        )
        .withColumn("average_order_value_gbp", safe_ratio("revenue_gbp", "order_count"))
    )


def product_performance(sales: DataFrame) -> DataFrame:
    """Per (stock code, description): net revenue, net quantity, orders; revenue descending."""
    return (
        sales.groupBy(F.col("stock_code").alias("product_code"), "description")
        .agg(
            money_sum("line_revenue_gbp").alias("revenue_gbp"),
            F.sum(F.col("quantity").cast("bigint")).alias("quantity_net"),
            F.count_distinct(purchase_invoice()).alias("invoice_count"),
        )
        .orderBy(F.desc("revenue_gbp"), "product_code", "description")
    )


def country_performance(sales: DataFrame) -> DataFrame:
    """Per country: net revenue, orders and purchasers; revenue descending."""
    return (
        sales.groupBy("country")
        .agg(
            money_sum("line_revenue_gbp").alias("revenue_gbp"),
            F.count_distinct(purchase_invoice()).alias("invoice_count"),
            F.count_distinct(purchase_customer()).alias("customer_count"),
        )
        .orderBy(F.desc("revenue_gbp"), "country")
    )


def customer_orders(sales: DataFrame) -> DataFrame:
    """Per purchaser: the number of distinct invoices holding their purchase lines."""
    return (
        sales.where(is_purchase() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice_no").alias("orders"))
    )


def repeat_customer_stats(sales: DataFrame) -> DataFrame:
    """Purchasers, repeat customers (two or more orders) and the repeat share."""
    per_customer = customer_orders(sales)
    return per_customer.agg(
        F.count(F.lit(1)).alias("identified_purchasing_customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_customer_share", safe_ratio("repeat_customers", "identified_purchasing_customers"))


def order_value_stats(sales: DataFrame, orders: DataFrame | None = None) -> DataFrame:
    """Net revenue, orders, average order value and the exact median order value.

    AOV divides all eligible revenue (return-only invoices included) by orders,
    so it is not the mean of the order values.
    """
    orders = invoice_rollup(sales) if orders is None else orders
    revenue = sales.agg(money_sum("line_revenue_gbp").alias("revenue_gbp"))
    median = percentile_bounds(orders, "net_revenue_gbp", [0.5]).select(
        F.col("n").alias("orders"),
        F.when(F.col("frac0") == 0, F.col("lo0")).otherwise((F.col("lo0") + F.col("hi0")) / 2).alias("_median"),
    )
    return F.broadcast(revenue).crossJoin(F.broadcast(median)).select(
        F.coalesce("revenue_gbp", F.lit(0).cast("decimal(28,4)")).alias("revenue_gbp"),
        F.col("orders").cast("bigint").alias("orders"),
        safe_ratio("revenue_gbp", "orders").alias("average_order_value_gbp"),
        F.col("_median").cast("double").alias("median_order_net_revenue_gbp"),
        F.col("_median").alias("_median_exact"),
    )


def revenue_leaders(country: DataFrame, product: DataFrame, monthly: DataFrame) -> DataFrame:
    """Top country and its share, top product row, highest and lowest month (unrounded)."""
    top_country = country.agg(
        F.min(F.struct(F.negative("revenue_gbp").alias("k"), F.col("country").alias("c"), F.col("revenue_gbp").alias("r"))).alias("t"),
        F.sum("revenue_gbp").alias("_total"),
    ).select(
        F.col("t.c").alias("top_country"),
        F.col("t.r").alias("top_country_revenue_gbp"),
        safe_ratio(F.col("t.r"), F.col("_total")).alias("top_country_revenue_share"),
    )
    top_product = product.agg(
        F.min(
            F.struct(
                F.negative("revenue_gbp").alias("k"),
                F.col("product_code").alias("c"),
                F.col("description").alias("d"),
                F.col("revenue_gbp").alias("r"),
            )
        ).alias("t")
    ).select(
        F.col("t.c").alias("top_stock_code"),
        F.col("t.d").alias("top_stock_code_description"),
        F.col("t.r").alias("top_stock_code_revenue_gbp"),
    )
    months = monthly.agg(
        F.min(F.struct(F.negative("revenue_gbp").alias("k"), F.col("month").alias("m"), F.col("revenue_gbp").alias("r"))).alias("hi"),
        F.min(F.struct(F.col("revenue_gbp").alias("k"), F.col("month").alias("m"))).alias("lo"),
    ).select(
        F.col("hi.m").alias("highest_revenue_month"),
        F.col("hi.r").alias("highest_month_revenue_gbp"),
        F.col("lo.m").alias("lowest_revenue_month"),
        F.col("lo.k").alias("lowest_month_revenue_gbp"),
    )
    return F.broadcast(top_country).crossJoin(F.broadcast(top_product)).crossJoin(F.broadcast(months))


def top_products(product: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-revenue product rows, ties by code then description."""
    return product.orderBy(F.desc("revenue_gbp"), "product_code", "description").limit(n)


def top_countries(country: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-revenue countries, ties by country."""
    return country.orderBy(F.desc("revenue_gbp"), "country").limit(n)


def latest_months(monthly: DataFrame, n: int = 5) -> DataFrame:
    """The n most recent months, oldest first."""
    return monthly.orderBy(F.desc("month")).limit(n).orderBy("month")


# Reference SQL (DuckDB dialect) for the tests; each reads clean_lines through
# ``cleaning.with_clean_lines``.
SALES_CTES = """
sales AS (
  SELECT *, CAST(date_trunc('month', invoice_at) AS DATE) AS month, quantity > 0 AS is_purchase
  FROM clean_lines WHERE revenue_eligible
),
orders AS (
  SELECT invoice_no, min(invoice_at) FILTER (WHERE is_purchase) AS order_date,
         (min({'a': invoice_at, 'c': customer_id}) FILTER (WHERE is_purchase AND customer_id IS NOT NULL)).c AS customer_id,
         CAST(sum(line_revenue_gbp) AS DECIMAL(28,4)) AS net_revenue_gbp
  FROM sales GROUP BY invoice_no HAVING bool_or(is_purchase)
),
monthly AS (
  SELECT m.month, CAST(m.revenue_gbp AS DECIMAL(28,4)) AS revenue_gbp, m.line_count,
         coalesce(o.n, 0) AS order_count,
         CAST(m.revenue_gbp AS DOUBLE) / nullif(coalesce(o.n, 0), 0) AS average_order_value_gbp
  FROM (SELECT month, sum(line_revenue_gbp) AS revenue_gbp, count(*) AS line_count FROM sales GROUP BY month) m
  LEFT JOIN (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n FROM orders GROUP BY 1) o
  USING (month)
),
products AS (
  SELECT stock_code AS product_code, description, CAST(sum(line_revenue_gbp) AS DECIMAL(28,4)) AS revenue_gbp,
         CAST(sum(quantity) AS BIGINT) AS quantity_net,
         count(DISTINCT invoice_no) FILTER (WHERE is_purchase) AS invoice_count
  FROM sales GROUP BY ALL
),
countries AS (
  SELECT country, CAST(sum(line_revenue_gbp) AS DECIMAL(28,4)) AS revenue_gbp,
         count(DISTINCT invoice_no) FILTER (WHERE is_purchase) AS invoice_count,
         count(DISTINCT customer_id) FILTER (WHERE is_purchase) AS customer_count
  FROM sales GROUP BY ALL
),
purchasers AS (
  SELECT customer_id, count(DISTINCT invoice_no) AS n FROM sales
  WHERE is_purchase AND customer_id IS NOT NULL GROUP BY customer_id
)"""


def _sales_sql(select: str) -> str:
    from tillroll.operators.cleaning import with_clean_lines

    return with_clean_lines(SALES_CTES + "\n" + select)


ELIGIBLE_SALES_SQL = _sales_sql("SELECT * FROM sales")
INVOICE_ROLLUP_SQL = _sales_sql("SELECT * FROM orders")
MONTHLY_KPIS_SQL = _sales_sql("SELECT * FROM monthly")
PRODUCT_PERFORMANCE_SQL = _sales_sql("SELECT * FROM products")
COUNTRY_PERFORMANCE_SQL = _sales_sql("SELECT * FROM countries")
REPEAT_CUSTOMER_STATS_SQL = _sales_sql(
    """SELECT count(*) AS identified_purchasing_customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / nullif(count(*), 0) AS repeat_customer_share
FROM purchasers"""
)
ORDER_VALUE_STATS_SQL = _sales_sql(
    """SELECT CAST(coalesce((SELECT sum(line_revenue_gbp) FROM sales), 0) AS DECIMAL(28,4)) AS revenue_gbp,
       (SELECT count(*) FROM orders) AS orders,
       (SELECT CAST(sum(line_revenue_gbp) AS DOUBLE) FROM sales) / nullif((SELECT count(*) FROM orders), 0)
         AS average_order_value_gbp,
       (SELECT median(CAST(net_revenue_gbp AS DOUBLE)) FROM orders) AS median_order_net_revenue_gbp"""
)
TOP_PRODUCTS_SQL = _sales_sql("SELECT * FROM products ORDER BY revenue_gbp DESC, product_code, description LIMIT 10")
TOP_COUNTRIES_SQL = _sales_sql("SELECT * FROM countries ORDER BY revenue_gbp DESC, country LIMIT 10")
LATEST_MONTHS_SQL = _sales_sql("SELECT * FROM (SELECT * FROM monthly ORDER BY month DESC LIMIT 5) ORDER BY month")
REVENUE_LEADERS_SQL = _sales_sql(
    """SELECT c.country AS top_country, c.revenue_gbp AS top_country_revenue_gbp,
       CAST(c.revenue_gbp AS DOUBLE) / nullif(CAST((SELECT sum(revenue_gbp) FROM countries) AS DOUBLE), 0)
         AS top_country_revenue_share,
       p.product_code AS top_stock_code, p.description AS top_stock_code_description,
       p.revenue_gbp AS top_stock_code_revenue_gbp,
       h.month AS highest_revenue_month, h.revenue_gbp AS highest_month_revenue_gbp,
       l.month AS lowest_revenue_month, l.revenue_gbp AS lowest_month_revenue_gbp
FROM (SELECT 1) one
LEFT JOIN (SELECT * FROM countries ORDER BY revenue_gbp DESC, country LIMIT 1) c ON true
LEFT JOIN (SELECT * FROM products ORDER BY revenue_gbp DESC, product_code, description LIMIT 1) p ON true
LEFT JOIN (SELECT * FROM monthly ORDER BY revenue_gbp DESC, month LIMIT 1) h ON true
LEFT JOIN (SELECT * FROM monthly ORDER BY revenue_gbp, month LIMIT 1) l ON true"""
)
