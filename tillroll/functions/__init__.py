"""Column-level rules: text normalisation and tolerant parsing of raw values."""

from tillroll.functions.parse import parse_customer_id, parse_invoice_at, parse_quantity, parse_unit_price
from tillroll.functions.text import (
    normalize_country,
    normalize_description,
    normalize_invoice_no,
    normalize_stock_code,
    strip_space,
)

__all__ = [
    "normalize_country",
    "normalize_description",
    "normalize_invoice_no",
    "normalize_stock_code",
    "parse_customer_id",
    "parse_invoice_at",
    "parse_quantity",
    "parse_unit_price",
    "strip_space",
]
