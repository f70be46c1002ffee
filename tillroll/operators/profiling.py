"""Profiles of the clean lines: shape, nulls, numeric distributions, flags, countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import exact_percentiles

NUMERIC_MEASURES = ["quantity", "unit_price_gbp", "line_revenue_gbp"]


def table_profile(lines: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, SQL type, row and column counts."""
    columns = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(dtype).alias("data_type"))
            for i, (name, dtype) in enumerate(lines.dtypes)
        ]
    )
    counts = lines.agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(F.inline(columns), "row_count", F.lit(len(lines.columns)).alias("column_count")).select(
        "column_name", "position", "data_type", "row_count", "column_count"
    )


def null_profile(lines: DataFrame) -> DataFrame:
    """Null count per column, most nulls first."""
    counts = lines.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in lines.columns])
    return counts.unpivot([], lines.columns, "column_name", "null_count").orderBy(
        F.desc("null_count"), "column_name"
    )


def numeric_profile(lines: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact p50/p90/p99 and max of the three measures.

    Both passes, for moments and for percentiles, handle all measures at once.
    """
    moments = []
    for measure in NUMERIC_MEASURES:
        number = F.col(measure).cast("double")
        parts = (F.count(measure), F.avg(number), F.stddev_samp(number), F.min(number), F.max(number))
        named = [part.alias(name) for part, name in zip(parts, ("count", "mean", "std", "min", "max"))]
        moments.append(F.struct(F.lit(measure).alias("measure"), *named))
    moments = lines.agg(F.array(*moments).alias("_all")).select(F.inline("_all"))
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(28,4)").alias("value")) for m in NUMERIC_MEASURES])
    quantiles = exact_percentiles(
        lines.select(F.inline(values)), "value", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], by=["measure"]
    )
    return moments.join(F.broadcast(quantiles), "measure", "left").select(
        "measure", "count", "mean", "std", "min", "p50", "p90", "p99", "max"
    )


def approx_numeric_profile(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max with approximate p50/p90/p99 (rank error <= n / accuracy)."""
    aggs = []
    for m in NUMERIC_MEASURES:
        aggs += [
            F.count(m).alias(f"{m}__count"),
            F.min(m).cast("double").alias(f"{m}__min"),
            F.max(m).cast("double").alias(f"{m}__max"),
            F.percentile_approx(F.col(m).cast("double"), [0.5, 0.9, 0.99], accuracy).alias(f"{m}__q"),
        ]
    one = lines.agg(*aggs)
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"{m}__count").alias("count"),
            F.col(f"{m}__min").alias("min"),
            F.col(f"{m}__q")[0].alias("p50"),
            F.col(f"{m}__q")[1].alias("p90"),
            F.col(f"{m}__q")[2].alias("p99"),
            F.col(f"{m}__max").alias("max"),
        )
        for m in NUMERIC_MEASURES
    ]
    return one.select(F.inline(F.array(*rows)))


def flag_breakdown(lines: DataFrame) -> DataFrame:
    """Line count per observed (is_cancelled, is_return, revenue_eligible), descending."""
    return (
        lines.groupBy("is_cancelled", "is_return", "revenue_eligible")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.desc("line_count"), "is_cancelled", "is_return", "revenue_eligible")
    )


def country_line_counts(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with the most clean lines, ties by country."""
    return (
        lines.groupBy("country")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.desc("line_count"), "country")
        .limit(n)
    )


# Reference SQL (DuckDB dialect) for the tests, reading clean_lines.
def _clean_sql(body: str) -> str:
    from tillroll.operators.cleaning import with_clean_lines

    return with_clean_lines("_q AS (SELECT 1)\n" + body)


NULL_PROFILE_SQL = _clean_sql(
    "SELECT column_name, null_count FROM (UNPIVOT (SELECT "
    + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
        for c in [
            "invoice_no", "stock_code", "description", "quantity", "invoice_at", "unit_price_gbp", "customer_id",
            "country", "is_cancelled", "is_return", "revenue_eligible", "line_revenue_gbp",
        ]
    )
    + " FROM clean_lines) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"
)
NUMERIC_PROFILE_SQL = _clean_sql(
    "\nUNION ALL ".join(
        f"""SELECT '{m}' AS measure, count({m}) AS count, avg(CAST({m} AS DOUBLE)) AS mean,
       stddev_samp(CAST({m} AS DOUBLE)) AS std, CAST(min({m}) AS DOUBLE) AS min,
       quantile_cont(CAST({m} AS DOUBLE), 0.5) AS p50, quantile_cont(CAST({m} AS DOUBLE), 0.9) AS p90,
       quantile_cont(CAST({m} AS DOUBLE), 0.99) AS p99, CAST(max({m}) AS DOUBLE) AS max FROM clean_lines"""
        for m in NUMERIC_MEASURES
    )
)
FLAG_BREAKDOWN_SQL = _clean_sql(
    "SELECT is_cancelled, is_return, revenue_eligible, count(*) AS line_count FROM clean_lines GROUP BY ALL"
)
COUNTRY_LINE_COUNTS_SQL = _clean_sql(
    "SELECT country, count(*) AS line_count FROM clean_lines GROUP BY country ORDER BY line_count DESC, country LIMIT 10"
)
