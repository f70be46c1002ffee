"""Why net revenue changed from month to month: products, units, prices and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.measures import is_purchase, money_sum, month_start
from tillroll.operators.cleaning import with_clean_lines
from tillroll.operators.joins import broadcast_if_small
from tillroll.runtime import materialize

MONEY = "decimal(28,4)"


def revenue_change_drivers(lines: DataFrame) -> DataFrame:
    """One row per month with eligible lines: its net revenue and five parts that add up to the change.

    A month is compared with the latest earlier month that has lines. Products bought in only one of the two
    count as new or dropped. For the others, volume prices the change in units at the earlier average price, and
    price is the rest. The first month has no change, so its parts are null.

    Lines are read once and summed per month and product; all else works on these sums.
    """
    sold = F.when(is_purchase(), F.col("line_revenue_gbp"))
    returned = F.when(F.col("quantity") < 0, F.col("line_revenue_gbp"))
    sums = lines.where("revenue_eligible").groupBy(month_start("invoice_at").alias("month"), "stock_code")
    sums = materialize(
        sums.agg(
            F.sum(F.when(is_purchase(), F.col("quantity").cast("long"))).alias("units"),
            money_sum(sold).alias("sold"),
            money_sum(returned).alias("returned"),
        )
    )

    zero = F.lit(0).cast(MONEY)
    months = sums.groupBy("month").agg(
        F.coalesce(money_sum("sold"), zero).alias("sold"), F.coalesce(money_sum("returned"), zero).alias("returned")
    )
    months = months.withColumn("revenue_gbp", (F.col("sold") + F.col("returned")).cast(MONEY))
    # This window orders calendar months, a few hundred rows in decades.
    calendar = Window.orderBy("month")
    months = months.select(
        "month",
        "revenue_gbp",
        F.lag("month").over(calendar).alias("prior_month"),
        F.lead("month").over(calendar).alias("next_month"),
        (F.col("revenue_gbp") - F.lag("revenue_gbp").over(calendar)).cast(MONEY).alias("revenue_change_gbp"),
        (F.col("returned") - F.lag("returned").over(calendar)).cast(MONEY).alias("returns_gbp"),
    )

    # Each product's months in order show what it sold before and whether it is missing afterwards.
    own = Window.partitionBy("stock_code").orderBy("month")
    neighbours = broadcast_if_small(months.select("month", "prior_month", "next_month"))
    bought = sums.where("units is not null").join(neighbours, "month").select(
        "*",
        (F.lag("month").over(own).eqNullSafe(F.col("prior_month"))).alias("stays"),
        F.lag("units").over(own).alias("units_before"),
        F.lag("sold").over(own).alias("sold_before"),
        (~F.lead("month").over(own).eqNullSafe(F.col("next_month"))).alias("ends"),
    )
    price_before = F.col("sold_before").cast("double") / F.col("units_before")
    volume = (F.col("units") - F.col("units_before")) * price_before
    price = F.col("sold").cast("double") - F.col("units") * price_before
    here = F.struct(
        "month",
        F.when(~F.col("stays"), F.col("sold")).alias("new"),
        F.lit(None).cast(MONEY).alias("dropped"),
        F.when(F.col("stays"), volume).alias("volume"),
        F.when(F.col("stays"), price).alias("price"),
    )
    nothing = F.lit(None)
    later = F.struct(
        F.col("next_month").alias("month"),
        nothing.cast(MONEY).alias("new"),
        F.when(F.col("ends"), -F.col("sold")).cast(MONEY).alias("dropped"),
        nothing.cast("double").alias("volume"),
        nothing.cast("double").alias("price"),
    )
    parts = bought.select(F.inline(F.array(here, later))).groupBy("month")
    parts = parts.agg(
        money_sum("new").alias("new"), money_sum("dropped").alias("dropped"), F.sum("volume").alias("volume"), F.sum("price").alias("price")
    )

    def part(name: str, kind: str):
        return F.when(F.col("prior_month").isNotNull(), F.coalesce(name, F.lit(0).cast(kind)))

    return months.join(parts, "month", "left").select(
        "month",
        "revenue_gbp",
        "revenue_change_gbp",
        part("new", MONEY).alias("new_products_gbp"),
        part("dropped", MONEY).alias("dropped_products_gbp"),
        part("volume", "double").alias("volume_gbp"),
        part("price", "double").alias("price_gbp"),
        "returns_gbp",
    )


# Reference SQL (DuckDB dialect) for the tests.
REVENUE_CHANGE_DRIVERS_SQL = with_clean_lines("""
eligible AS (SELECT *, CAST(date_trunc('month', invoice_at) AS DATE) AS month FROM clean_lines WHERE revenue_eligible),
months AS (
  SELECT month, sum(line_revenue_gbp) AS revenue,
         coalesce(sum(line_revenue_gbp) FILTER (WHERE quantity < 0), 0) AS returned
  FROM eligible GROUP BY month),
steps AS (SELECT m.month, (SELECT max(p.month) FROM months p WHERE p.month < m.month) AS before FROM months m),
sold AS (
  SELECT month, stock_code, sum(quantity) AS units, sum(line_revenue_gbp) AS revenue
  FROM eligible WHERE quantity > 0 GROUP BY ALL),
compared AS (
  SELECT s.month, n.units, n.revenue, CAST(NULL AS BIGINT) AS old_units, CAST(NULL AS DECIMAL(28,4)) AS old_revenue
  FROM steps s JOIN sold n ON n.month = s.month
  WHERE NOT EXISTS (SELECT 1 FROM sold o WHERE o.month = s.before AND o.stock_code = n.stock_code)
  UNION ALL
  SELECT s.month, n.units, n.revenue, o.units, o.revenue
  FROM steps s JOIN sold o ON o.month = s.before LEFT JOIN sold n ON n.month = s.month AND n.stock_code = o.stock_code),
parts AS (
  SELECT month,
         sum(revenue) FILTER (WHERE old_units IS NULL) AS new_products,
         -sum(old_revenue) FILTER (WHERE units IS NULL) AS dropped_products,
         sum((units - old_units) * (old_revenue::DOUBLE / old_units)) AS volume,
         sum(units * (revenue::DOUBLE / units - old_revenue::DOUBLE / old_units)) AS price
  FROM compared GROUP BY month)
SELECT m.month, m.revenue, m.revenue - b.revenue,
       CASE WHEN b.month IS NOT NULL THEN coalesce(new_products, 0) END,
       CASE WHEN b.month IS NOT NULL THEN coalesce(dropped_products, 0) END,
       CASE WHEN b.month IS NOT NULL THEN coalesce(volume, 0) END,
       CASE WHEN b.month IS NOT NULL THEN coalesce(price, 0) END,
       m.returned - b.returned
FROM months m JOIN steps USING (month) LEFT JOIN months b ON b.month = before LEFT JOIN parts ON parts.month = m.month""")
