"""Shared business definitions as column expressions.

- eligible: not cancelled, quantity <> 0 and unit price > 0 (stored as revenue_eligible).
- purchase line: eligible and quantity > 0.
- net revenue: summed line revenue of eligible lines; returns subtract.
- order: a distinct invoice with at least one purchase line.
- purchaser: a known customer with at least one purchase line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_purchase() -> Column:
    return F.col("revenue_eligible") & (F.col("quantity") > 0)


def purchase_invoice() -> Column:
    """invoice_no on purchase lines, else null (for distinct order counts)."""
    return F.when(is_purchase(), F.col("invoice_no"))


def purchase_customer() -> Column:
    """customer_id on purchase lines, else null (for distinct purchaser counts)."""
    return F.when(is_purchase(), F.col("customer_id"))


def money_sum(c) -> Column:
    """Exact decimal sum, typed DECIMAL(28,4)."""
    return F.sum(c).cast("decimal(28,4)")


def safe_ratio(num, den) -> Column:
    """num / den as double; null when the divisor is 0 or null."""
    return F.try_divide(F.col(num).cast("double") if isinstance(num, str) else num.cast("double"),
                        F.col(den).cast("double") if isinstance(den, str) else den.cast("double"))


def month_start(c) -> Column:
    """First day of the calendar month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(F.col(c) if isinstance(c, str) else c), "month")
