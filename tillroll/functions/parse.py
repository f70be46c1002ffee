"""Tolerant parsing of raw text into typed values; anything unparseable is null.

Parsing checks the text's shape with a regular expression first and then uses
``try_cast``, so ANSI mode never raises and no locale or session time zone is
involved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import strip_space

_INTEGRAL = r"^([+-]?[0-9]+)(\.0+)?$"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def _integral(c, sql_type: str) -> Column:
    text = strip_space(c)
    whole = F.when(text.contains("."), F.regexp_extract(text, _INTEGRAL, 1)).otherwise(text)
    return F.when(text.rlike(_INTEGRAL), whole.try_cast(sql_type))


def parse_quantity(c) -> Column:
    """Plain decimal text with an integral value that fits INT ('12', '12.0', '-3')."""
    return _integral(c, "int")


def parse_customer_id(c) -> Column:
    """Plain decimal text with an integral value that fits BIGINT ('17850.0' gives 17850)."""
    return _integral(c, "bigint")


def parse_unit_price(c) -> Column:
    """Plain decimal text rounded half-up to four places, fitting DECIMAL(18,4)."""
    text = strip_space(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("decimal(18,4)"))


def parse_invoice_at(c) -> Column:
    """``yyyy-MM-dd`` with an optional `` ``/``T`` and ``HH:mm[:ss]``; must be a real time."""
    text = strip_space(c)
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
