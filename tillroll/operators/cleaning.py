"""Cleaning: raw invoice-line text to typed, deduplicated, flagged, priced lines.

The steps run in a fixed order, and the order matters: deduplication follows
normalisation (rows that differ only in padding or number format collapse), and
description filling follows deduplication (so clean lines can hold identical
rows, which are never deduplicated again).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import functions as tf
from tillroll.operators.joins import broadcast_if_small
from tillroll.runtime import materialize
from tillroll.schemas import CLEAN_COLUMNS, LINE_COLUMNS, RAW_COLUMNS, REQUIRED_COLUMNS, SOURCE_COLUMNS, require_source_columns

UNKNOWN_DESCRIPTION = "Unknown description"


def source_conform(raw: DataFrame) -> DataFrame:
    """Check the eight source columns exist and rename them to clean names.

    Raises ``ValueError`` naming every missing column in sorted order. Extra
    source columns pass through unchanged after the eight.
    """
    require_source_columns(raw)
    extras = [c for c in raw.columns if c not in SOURCE_COLUMNS]
    return raw.select(*[F.col(src).alias(dst) for src, dst in SOURCE_COLUMNS.items()], *extras)


def normalize_text(lines: DataFrame) -> DataFrame:
    """Apply the four text rules to the renamed columns."""
    return lines.withColumns(
        {
            "invoice_no": tf.normalize_invoice_no("invoice_no"),
            "stock_code": tf.normalize_stock_code("stock_code"),
            "description": tf.normalize_description("description"),
            "country": tf.normalize_country("country"),
        }
    )


def coerce_types(lines: DataFrame) -> DataFrame:
    """Parse quantity, price, time and customer from text; unparseable values are null."""
    return lines.withColumns(
        {
            "quantity": tf.parse_quantity("quantity"),
            "invoice_at": tf.parse_invoice_at("invoice_at"),
            "unit_price_gbp": tf.parse_unit_price("unit_price_gbp"),
            "customer_id": tf.parse_customer_id("customer_id"),
        }
    )


def typed_lines(raw: DataFrame) -> DataFrame:
    """Conformed, normalised and parsed lines: every raw row, any column may be null."""
    return coerce_types(normalize_text(source_conform(raw)))


def _complete() -> Column:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_fields() -> Column:
    """Comma-joined names of the required fields that are null, in schema order."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Keep rows with every required field; customer and description may be null.

    The values are packed and unpacked first. Otherwise the condition would be moved to the raw text, and the
    text rules would run once for it and again for the result.
    """
    return typed.select(F.inline(F.array(F.struct(*LINE_COLUMNS)))).where(_complete())


def dropped_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that drop_incomplete removes, unchanged, with their missing fields.

    Raw values ride along beside their parsed form, so one narrow pass both
    decides and quarantines; no join back to the source is needed.
    """
    renamed = source_conform(raw)
    both = renamed.select(
        *[F.col(dst).alias(f"_raw_{dst}") for dst in LINE_COLUMNS],
        *[F.col(dst) for dst in LINE_COLUMNS],
    )
    both = coerce_types(normalize_text(both))
    raw_values = [F.col(f"_raw_{dst}").alias(src) for src, dst in SOURCE_COLUMNS.items()]
    return both.where(~_complete()).select(*raw_values, missing_fields().alias("missing_fields"))


def dedup_lines(valid: DataFrame, rows: int = 0) -> DataFrame:
    """Collapse rows equal in all eight normalised columns (nulls compare equal).

    `rows` says about how many there are, so that a large sheet is dealt to more tasks.
    """
    return each_once(valid, LINE_COLUMNS, INVOICE_KEY, rows)


#: A sheet with more lines for each shuffle partition is dealt to more tasks, so that none has to hold more.
TASK_LINES = 2_000_000
#: Equal lines share these columns, and the similar lines of an invoice are small when they are shuffled together.
INVOICE_KEY = ["invoice_no", "invoice_at"]


def each_once(lines: DataFrame, columns: list[str], dealt_by: list[str], rows: int, **measures: Column) -> DataFrame:
    """Every different row of `columns` once, with measures of its copies.

    Few lines repeat, so looking for repeats in each part of the input first would save no shuffling. It would
    hold every line of that part in memory, and a compact file has many millions of lines in one part. So lines
    are dealt to tasks by the columns `dealt_by` first. `rows` says about how many lines there are.

    The country is returned as a measure. Spark sorts lines for a measure that is text, where it would otherwise
    keep them in hash tables of several times the size, which end up on disk. The condition on it holds for all
    lines. It keeps the measure where no reader asks for the country.
    """
    tasks = rows // TASK_LINES + 1
    more = tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = lines.repartition(*([tasks] if more else []), *dealt_by).groupBy(*columns)
    unique = copies.agg(F.max("country").alias("_country"), *(value.alias(name) for name, value in measures.items()))
    unique = unique.where(F.length(F.coalesce("_country", F.lit(""))) >= 0)
    return unique.withColumn("country", F.col("_country")).drop("_country")


def complete_unique_lines(typed: DataFrame) -> DataFrame:
    """drop_incomplete then dedup_lines, fused into one aggregate; see `counted_unique_lines`."""
    return counted_unique_lines(typed).drop("copies")


def counted_unique_lines(typed: DataFrame) -> DataFrame:
    """The complete lines, each once, with how many `copies` there were.

    Completeness is a function of the grouped columns, so it is carried through
    the aggregate and filtered on its result. A filter on the grouping columns
    would be pushed below the shuffle into the scan, where the text rules run
    before the rows are spread across tasks.
    """
    flagged = typed.select(*LINE_COLUMNS, _complete().alias("_complete"))
    measures = {"_complete": F.max("_complete"), "copies": F.count(F.lit(1))}
    return each_once(flagged, LINE_COLUMNS, INVOICE_KEY, typed.count(), **measures).where("_complete").drop("_complete")


def flag_lines(unique: DataFrame) -> DataFrame:
    """Add is_cancelled, is_return and revenue_eligible; no row is removed."""
    cancelled = F.col("invoice_no").startswith("C")
    return unique.withColumns(
        {
            "is_cancelled": cancelled,
            "is_return": (F.col("quantity") < 0) & ~cancelled,
            "revenue_eligible": ~cancelled & (F.col("quantity") != 0) & (F.col("unit_price_gbp") > 0),
        }
    )


def line_revenue(flagged: DataFrame) -> DataFrame:
    """quantity x unit price when eligible, otherwise exactly zero (never null)."""
    revenue = F.when(F.col("revenue_eligible"), F.col("quantity") * F.col("unit_price_gbp")).otherwise(F.lit(0))
    return flagged.withColumn("line_revenue_gbp", revenue.cast("decimal(18,4)"))


def most_frequent(lines: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per ``key``: the non-null ``value`` on most rows, ties to the smallest string.

    A two-level aggregate (count per pair, then the best pair per key): both
    levels combine map-side, so a key on a third of all rows costs no more than
    its number of distinct values. Keys whose values are all null get a null.
    No filter is applied before the first level, so the input's own shuffle
    can be reused by other consumers of the same lines.
    """
    votes = lines.groupBy(key, value).agg(F.count(F.lit(1)).alias("_votes"))
    ranked = F.when(F.col(value).isNotNull(), F.struct(F.negative("_votes").alias("v"), F.col(value).alias("d")))
    best = votes.groupBy(key).agg(F.min(ranked).alias("_b"))
    return best.select(key, F.col("_b.d").alias(out))


def impute_description(priced: DataFrame) -> DataFrame:
    """Per stock code: the fill value for a missing description.

    The code's most frequent non-null description over all deduplicated lines
    (cancellations and returns vote too), else 'Unknown description'.
    """
    modes = most_frequent(priced, "stock_code", "description", "fill_description")
    return modes.select("stock_code", F.coalesce("fill_description", F.lit(UNKNOWN_DESCRIPTION)).alias("fill_description"))


def fill_descriptions(priced: DataFrame) -> DataFrame:
    """Replace each null description by its code's fill value; others are untouched.

    The fill table has one row per stock code and is stored first. Unless there are very many codes, it is
    sent to the lines, which then need no shuffle. All lines are read twice, so pass stored ones.
    """
    fills = materialize(impute_description(priced)).withColumnRenamed("stock_code", "fill_code")
    return (
        priced.join(broadcast_if_small(fills), F.col("stock_code").eqNullSafe(F.col("fill_code")), "left")
        .withColumn("description", F.coalesce("description", "fill_description"))
        .select(*CLEAN_COLUMNS)
    )


def priced_lines(raw: DataFrame) -> DataFrame:
    """Conform, normalise, parse, drop incomplete, deduplicate, flag and price."""
    return line_revenue(flag_lines(complete_unique_lines(typed_lines(raw))))


def clean_lines(raw: DataFrame, path: str | None = None) -> DataFrame:
    """The whole cleaning job: raw sheet to clean lines (see module docstring).

    The lines are stored once, in the new folder `path` if given, and only their descriptions are filled when
    they are read. So results may read them more than once.
    """
    return fill_descriptions(materialize(priced_lines(raw), path))


def coerced_values(raw: DataFrame) -> DataFrame:
    """Each raw row's four parsed values beside their raw text."""
    return raw.select(
        F.col("Quantity").alias("raw_quantity"),
        tf.parse_quantity("Quantity").alias("quantity"),
        F.col("UnitPrice").alias("raw_unit_price"),
        tf.parse_unit_price("UnitPrice").alias("unit_price_gbp"),
        F.col("CustomerID").alias("raw_customer_id"),
        tf.parse_customer_id("CustomerID").alias("customer_id"),
        F.col("InvoiceDate").alias("raw_invoice_date"),
        tf.parse_invoice_at("InvoiceDate").alias("invoice_at"),
    )


__all__ = [
    "RAW_COLUMNS",
    "clean_lines",
    "coerce_types",
    "coerced_values",
    "dedup_lines",
    "drop_incomplete",
    "dropped_rows",
    "fill_descriptions",
    "flag_lines",
    "impute_description",
    "line_revenue",
    "most_frequent",
    "normalize_text",
    "priced_lines",
    "source_conform",
    "typed_lines",
]


# Reference SQL (DuckDB dialect) of the cleaning rules, over a table named
# invoice_sheet. Used by the tests as an independent statement of the rules;
# ``with_clean_lines`` prefixes these CTEs so a query can read clean_lines.
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]"
CLEAN_LINES_CTES = rf"""
stripped AS (
  SELECT
    InvoiceNo AS r_inv, StockCode AS r_code, Description AS r_desc, Quantity AS r_qty,
    InvoiceDate AS r_date, UnitPrice AS r_price, CustomerID AS r_cust, Country AS r_country,
    regexp_replace(InvoiceNo, '^{_WS}+|{_WS}+$', '', 'g') AS s_inv,
    regexp_replace(StockCode, '^{_WS}+|{_WS}+$', '', 'g') AS s_code,
    regexp_replace(regexp_replace(Description, '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS s_desc,
    regexp_replace(regexp_replace(Country, '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS s_country,
    regexp_replace(Quantity, '^{_WS}+|{_WS}+$', '', 'g') AS s_qty,
    regexp_replace(InvoiceDate, '^{_WS}+|{_WS}+$', '', 'g') AS s_date,
    regexp_replace(UnitPrice, '^{_WS}+|{_WS}+$', '', 'g') AS s_price,
    regexp_replace(CustomerID, '^{_WS}+|{_WS}+$', '', 'g') AS s_cust
  FROM invoice_sheet
),
titled AS (
  SELECT *,
    array_to_string(list_transform(regexp_extract_all(s_country, '(\pL+|\PL+)'),
      lambda p: CASE WHEN regexp_matches(p, '^\pL') THEN upper(substring(p, 1, 1)) || lower(substring(p, 2)) ELSE p END), '') AS t_country
  FROM stripped
),
typed AS (
  SELECT
    upper(s_inv) AS invoice_no,
    nullif(regexp_replace(upper(s_code), '^([0-9]+)\.0$', '\1'), '') AS stock_code,
    s_desc AS description,
    CASE WHEN regexp_full_match(s_qty, '[+-]?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(s_qty, '^[+-]?[0-9]+') AS INTEGER) END AS quantity,
    CASE WHEN regexp_full_match(s_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?')
          AND (length(s_date) = 10 OR substring(s_date, 12, 2) < '24')
         THEN TRY_CAST(s_date AS TIMESTAMP) END AS invoice_at,
    CASE WHEN regexp_full_match(s_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(s_price AS DECIMAL(18,4)) END AS unit_price_gbp,
    CASE WHEN regexp_full_match(s_cust, '[+-]?[0-9]+(\.0+)?')
         THEN TRY_CAST(regexp_extract(s_cust, '^[+-]?[0-9]+') AS BIGINT) END AS customer_id,
    CASE t_country WHEN 'Eire' THEN 'EIRE' WHEN 'Usa' THEN 'USA' WHEN 'Uae' THEN 'UAE' ELSE t_country END AS country,
    r_inv, r_code, r_desc, r_qty, r_date, r_price, r_cust, r_country
  FROM titled
),
valid AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_at, unit_price_gbp, customer_id, country
  FROM typed
  WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL
    AND invoice_at IS NOT NULL AND unit_price_gbp IS NOT NULL AND country IS NOT NULL
),
deduped AS (SELECT DISTINCT * FROM valid),
flagged AS (
  SELECT *, invoice_no LIKE 'C%' AS is_cancelled,
         quantity < 0 AND NOT invoice_no LIKE 'C%' AS is_return,
         NOT invoice_no LIKE 'C%' AND quantity <> 0 AND unit_price_gbp > 0 AS revenue_eligible
  FROM deduped
),
priced AS (
  SELECT *, CAST(CASE WHEN revenue_eligible THEN quantity * unit_price_gbp ELSE 0 END AS DECIMAL(18,4)) AS line_revenue_gbp
  FROM flagged
),
description_votes AS (
  SELECT stock_code, description, count(*) AS votes FROM priced WHERE description IS NOT NULL GROUP BY ALL
),
fills AS (
  SELECT c.stock_code, coalesce(v.fill, 'Unknown description') AS fill_description
  FROM (SELECT DISTINCT stock_code FROM priced) c
  LEFT JOIN (SELECT stock_code, first(description ORDER BY votes DESC, description) AS fill
             FROM description_votes GROUP BY stock_code) v USING (stock_code)
),
clean_lines AS (
  SELECT p.invoice_no, p.stock_code, coalesce(p.description, f.fill_description) AS description, p.quantity,
         p.invoice_at, p.unit_price_gbp, p.customer_id, p.country, p.is_cancelled, p.is_return,
         p.revenue_eligible, p.line_revenue_gbp
  FROM priced p LEFT JOIN fills f USING (stock_code)
)"""


def with_clean_lines(sql: str) -> str:
    """Prefix a DuckDB query that reads ``clean_lines`` (and the stage CTEs) with the cleaning CTEs."""
    return "WITH " + CLEAN_LINES_CTES + ",\n" + sql.strip().removeprefix("WITH").lstrip()


CLEAN_LINES_SQL = with_clean_lines("_q AS (SELECT 1) SELECT * FROM clean_lines")
IMPUTE_DESCRIPTION_SQL = with_clean_lines("_q AS (SELECT 1) SELECT * FROM fills")
DROP_INCOMPLETE_SQL = with_clean_lines("_q AS (SELECT 1) SELECT * FROM valid")
DEDUP_LINES_SQL = with_clean_lines("_q AS (SELECT 1) SELECT * FROM deduped")
FLAG_LINES_SQL = with_clean_lines("_q AS (SELECT 1) SELECT * FROM flagged")
LINE_REVENUE_SQL = with_clean_lines("_q AS (SELECT 1) SELECT * FROM priced")
DROPPED_ROWS_SQL = with_clean_lines(
    """_q AS (SELECT 1)
SELECT r_inv AS InvoiceNo, r_code AS StockCode, r_desc AS Description, r_qty AS Quantity,
       r_date AS InvoiceDate, r_price AS UnitPrice, r_cust AS CustomerID, r_country AS Country,
       concat_ws(',', CASE WHEN invoice_no IS NULL THEN 'invoice_no' END, CASE WHEN stock_code IS NULL THEN 'stock_code' END,
                 CASE WHEN quantity IS NULL THEN 'quantity' END, CASE WHEN invoice_at IS NULL THEN 'invoice_at' END,
                 CASE WHEN unit_price_gbp IS NULL THEN 'unit_price_gbp' END, CASE WHEN country IS NULL THEN 'country' END)
       AS missing_fields
FROM typed
WHERE invoice_no IS NULL OR stock_code IS NULL OR quantity IS NULL OR invoice_at IS NULL
   OR unit_price_gbp IS NULL OR country IS NULL"""
)
COERCE_TYPES_SQL = with_clean_lines(
    """_q AS (SELECT 1)
SELECT r_qty AS raw_quantity, quantity, r_price AS raw_unit_price, unit_price_gbp,
       r_cust AS raw_customer_id, customer_id, r_date AS raw_invoice_date, invoice_at
FROM typed"""
)
SOURCE_CONFORM_SQL = """
SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoice_at, UnitPrice AS unit_price_gbp, CustomerID AS customer_id, Country AS country
FROM invoice_sheet"""
NORMALIZE_INVOICE_NO_SQL = with_clean_lines(
    "_q AS (SELECT 1) SELECT DISTINCT r_inv AS raw_invoice_no, invoice_no FROM typed WHERE r_inv IS NOT NULL"
)
NORMALIZE_STOCK_CODE_SQL = with_clean_lines(
    "_q AS (SELECT 1) SELECT DISTINCT r_code AS raw_stock_code, stock_code FROM typed WHERE r_code IS NOT NULL"
)
NORMALIZE_DESCRIPTION_SQL = with_clean_lines(
    "_q AS (SELECT 1) SELECT DISTINCT r_desc AS raw_description, description FROM typed WHERE r_desc IS NOT NULL"
)
NORMALIZE_COUNTRY_SQL = with_clean_lines(
    "_q AS (SELECT 1) SELECT DISTINCT r_country AS raw_country, country FROM typed WHERE r_country IS NOT NULL"
)
