"""Cancellations and returns matched with what the same customer bought before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.measures import is_purchase
from tillroll.runtime import materialize

CREDIT_KEY = ["invoice_no", "stock_code", "customer_id", "invoice_at", "unit_price_gbp"]


def match_credits(lines: DataFrame) -> DataFrame:
    """One row per credit: its units, and how many of them undo units bought earlier and not yet credited.

    Credits are the lines with a negative quantity, summed per invoice, product, customer, time and price. Those
    of one customer and product are served in order of time, invoice and price. Guests' credits match nothing.

    With S units bought and C credited up to some credit, the units matched so far are C plus the smallest
    value that S - C has had, if that is below 0. So running sums and a running minimum give every credit's share:
    three windows over one sort, and no loop over credits.
    """
    columns = [*CREDIT_KEY, "is_cancelled", "quantity"]
    wanted = materialize(lines.where(is_purchase() | (F.col("quantity") < 0)).select(*columns, is_purchase().alias("sold")))
    credited = F.sum(-F.col("quantity").cast("long")).alias("credited_quantity")
    credits = wanted.where("not sold").groupBy(*CREDIT_KEY).agg(F.max("is_cancelled").alias("is_cancelled"), credited)

    # Only purchases of products that the customer has returned matter.
    pair = ["customer_id", "stock_code"]
    known = credits.where("customer_id is not null")
    bought = wanted.where("sold and customer_id is not null and invoice_at is not null")
    bought = bought.groupBy(*pair, "invoice_at").agg(F.sum(F.col("quantity").cast("long")).alias("bought"))
    bought = bought.join(known.select(*pair).distinct(), pair, "left_semi")
    events = known.unionByName(bought, allowMissingColumns=True)

    # Purchases come before credits of the same time.
    order = [F.col("invoice_at").asc_nulls_first(), F.col("credited_quantity").isNotNull(), "invoice_no", "unit_price_gbp"]
    served = Window.partitionBy(*pair).orderBy(*order)
    up_to_here = served.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = served.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    open_units = F.sum(F.coalesce("bought", none) - F.coalesce("credited_quantity", none)).over(up_to_here)
    events = events.withColumn("_open", F.when(F.col("credited_quantity").isNotNull(), open_units))
    lacking, lacked = (F.least(F.coalesce(F.min("_open").over(w), none), none) for w in (up_to_here, before))
    matched = events.withColumn("matched_quantity", F.col("credited_quantity") + lacking - lacked)
    matched = matched.where("credited_quantity is not null").drop("bought", "_open")

    guests = credits.where("customer_id is null").withColumn("matched_quantity", none)
    return matched.unionByName(guests).select(
        *CREDIT_KEY,
        "is_cancelled",
        "credited_quantity",
        "matched_quantity",
        (F.col("credited_quantity") - F.col("matched_quantity")).alias("unmatched_quantity"),
        (F.col("matched_quantity").cast("decimal(19,0)") * F.col("unit_price_gbp")).cast("decimal(28,4)").alias("matched_value_gbp"),
    )
