"""Column names and types of the raw sheet, the clean lines and the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Raw export column name -> clean column name, in export order.
SOURCE_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_at",
    "UnitPrice": "unit_price_gbp",
    "CustomerID": "customer_id",
    "Country": "country",
}
RAW_COLUMNS = list(SOURCE_COLUMNS)
LINE_COLUMNS = list(SOURCE_COLUMNS.values())

# Fields a usable line must carry; customer and description may be missing.
REQUIRED_COLUMNS = ["invoice_no", "stock_code", "quantity", "invoice_at", "unit_price_gbp", "country"]

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)

RAW_SHEET = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

TYPED_LINE = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_at", T.TimestampNTZType()),
        T.StructField("unit_price_gbp", MONEY),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

CLEAN_LINE = T.StructType(
    TYPED_LINE.fields
    + [
        T.StructField("is_cancelled", T.BooleanType()),
        T.StructField("is_return", T.BooleanType()),
        T.StructField("revenue_eligible", T.BooleanType()),
        T.StructField("line_revenue_gbp", MONEY),
    ]
)
CLEAN_COLUMNS = CLEAN_LINE.fieldNames()

DIM_DATE = T.StructType(
    [
        T.StructField("full_date", T.DateType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)
DIM_PRODUCT = T.StructType(
    [T.StructField("product_code", T.StringType()), T.StructField("product_description", T.StringType())]
)
DIM_CUSTOMER = T.StructType([T.StructField("customer_id", T.LongType())])
FACT_SALES_LINE = T.StructType(
    [
        T.StructField("sale_line_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("invoice_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price_gbp", MONEY),
        T.StructField("line_revenue_gbp", MONEY),
        T.StructField("is_cancelled", T.BooleanType()),
        T.StructField("is_return", T.BooleanType()),
        T.StructField("revenue_eligible", T.BooleanType()),
    ]
)

STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "dim_customer": DIM_CUSTOMER,
    "fact_sales_line": FACT_SALES_LINE,
}


def require_source_columns(raw: DataFrame) -> None:
    """Raise ``ValueError`` naming every source column that the sheet lacks, in sorted order."""
    missing = sorted(set(SOURCE_COLUMNS) - set(raw.columns))
    if missing:
        raise ValueError("Source sheet is missing columns: " + ", ".join(missing))
