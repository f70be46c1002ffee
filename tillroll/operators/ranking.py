"""Global ranks, prefix sums and exact quantiles without a single-task window.

An unpartitioned window moves every row into one task. These helpers instead
cut the ordered domain into order-preserving buckets (split points from an
approximate quantile pass; they change only balance, never the answer), count
each bucket, take running offsets over that small bucket table, and finish with
a window *within* each bucket. Every result is exact.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime import materialize

DEFAULT_BUCKETS = 512


def _bucketize(df: DataFrame, key: Column, buckets: int, out: str) -> DataFrame:
    """Add ``out``: a bucket number that never decreases as ``key`` grows."""
    keyed = df.withColumn("_bucket_key", key.cast("double"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = keyed.approxQuantile("_bucket_key", probs, 1.0 / (4 * buckets)) if buckets > 1 else []
    splits = [float("-inf")] + sorted({c for c in cuts if c == c}) + [float("inf")]
    if len(splits) == 2:
        return keyed.withColumn(out, F.lit(0.0)).drop("_bucket_key")
    bucketizer = Bucketizer(splits=splits, inputCol="_bucket_key", outputCol=out, handleInvalid="keep")
    return bucketizer.transform(keyed).drop("_bucket_key")


def _bucket_offsets(df: DataFrame, bucket: str, weight: Column) -> DataFrame:
    """Per bucket: the summed weight of every earlier bucket (a tiny table)."""
    totals = df.groupBy(bucket).agg(F.sum(weight).alias("_bucket_total"))
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(bucket, F.coalesce(F.sum("_bucket_total").over(running), F.lit(0)).alias("_offset"))


def order_statistics(values: DataFrame, by: list[str], positions: Column) -> DataFrame:
    """Find the values at some positions of each group's ascending order, whatever its size.

    `values` has the columns `by` and `value`; `positions` is an array of 0-based positions in terms of `n`, the
    group's number of non-null values. Returns, for each position within the group, `by`, `n`, `position`, the
    `value` there, how many rows are `below` it and equal to it (`ties`), and the `next` larger value.

    All groups share one histogram. Its values are cut into buckets whose edges grow by a thousandth, so that
    their number is bounded. Only buckets that hold a wanted position are sorted.
    """
    hist = materialize(values.where(F.col("value").isNotNull()).groupBy(*by, "value").agg(F.count(F.lit(1)).alias("ties")))
    number = F.col("value").cast("double")
    hist = hist.withColumn("_bucket", F.floor(F.signum(number) * F.log1p(F.abs(number)) * 1000))
    group, ordered = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("_bucket")
    buckets = hist.groupBy(*by, "_bucket").agg(F.sum("ties").alias("_rows"), F.min("value").alias("_low"))
    buckets = buckets.select(
        *by,
        "_bucket",
        (F.sum("_rows").over(ordered) - F.col("_rows")).alias("_start"),
        F.sum("_rows").over(ordered).alias("_end"),
        F.lead("_low").over(ordered).alias("_after"),
        F.sum("_rows").over(group).alias("n"),
    )
    within = F.filter(positions, lambda at: (at >= F.col("_start")) & (at < F.col("_end")))
    buckets = buckets.withColumn("_wanted", within).where(F.size("_wanted") > 0)
    inside = Window.partitionBy(*by, "_bucket").orderBy("value")
    placed = hist.join(F.broadcast(buckets), [*by, "_bucket"]).select(
        *by,
        "n",
        "value",
        "ties",
        (F.col("_start") + F.sum("ties").over(inside) - F.col("ties")).alias("below"),
        F.coalesce(F.lead("value").over(inside), F.col("_after")).alias("next"),
        "_wanted",
    )
    here = F.filter("_wanted", lambda at: (at >= F.col("below")) & (at < F.col("below") + F.col("ties")))
    return placed.select(*by, "n", "value", "ties", "below", "next", F.explode(here).alias("position"))


def row_positions(
    df: DataFrame,
    order: list[Column],
    bucket_key: Column,
    *,
    buckets: int = DEFAULT_BUCKETS,
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in the total order ``order``.

    ``bucket_key`` must never decrease along ``order`` (for example the leading
    sort value, negated for a descending order); rows are cut into buckets by it.
    """
    staged = _bucketize(materialize(df), bucket_key, buckets, "_bucket")
    offsets = _bucket_offsets(staged, "_bucket", F.lit(1))
    inside = Window.partitionBy("_bucket").orderBy(*order)
    return (
        staged.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + F.row_number().over(inside))
        .drop("_bucket", "_offset")
    )


#: Rows that `dense_line_numbers` aims to sort at a time.
ROWS_PER_BUCKET = 100_000


def dense_line_numbers(df: DataFrame, order: list[str], *, buckets: int | None = None, out: str = "line_no") -> DataFrame:
    """Number rows 1..N, each number once, the same numbering for the same input.

    Rows are spread by a hash of all their columns, so no key (a hot product, a
    busy day) can swamp a task; within a bucket they are numbered in ``order``.
    Without ``buckets``, their number follows from the counted rows.
    Identical rows are interchangeable, so the numbering is still repeatable.
    """
    buckets = buckets or df.count() // ROWS_PER_BUCKET + 1
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    staged = df.withColumn("_bucket", bucket)
    offsets = _bucket_offsets(staged, "_bucket", F.lit(1))
    inside = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return (
        staged.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.col("_offset") + F.row_number().over(inside))
        .drop("_bucket", "_offset")
    )


def percentile_bounds(df: DataFrame, value: str, quantiles: list[float], by: list[str] | None = None) -> DataFrame:
    """The two neighbouring order statistics around each requested quantile.

    One row per group of ``by`` with a value, or just one row: ``n``, and for each quantile i ``lo{i}`` =
    x[floor h], ``hi{i}`` = x[floor h + 1] (or x[floor h] at the end) and ``frac{i}`` = h - floor h,
    where h = (n - 1) q over the values sorted ascending. Values keep their type.
    """
    by = by or []

    def place(q: float) -> Column:
        return (F.col("n") - 1) * F.lit(q)

    positions = F.array_distinct(F.array(*[F.floor(place(q)) for q in quantiles]))
    found = order_statistics(df.select(*by, F.col(value).alias("value")), by, positions)
    upper = F.when(F.col("position") + 1 < F.col("below") + F.col("ties"), F.col("value")).otherwise(
        F.coalesce("next", "value")
    )
    aggs = [F.coalesce(F.max("n"), F.lit(0)).alias("n")]
    for i, q in enumerate(quantiles):
        here = F.col("position") == F.floor(place(q))
        aggs += [F.max(F.when(here, F.col("value"))).alias(f"lo{i}"), F.max(F.when(here, upper)).alias(f"hi{i}")]
        aggs.append(F.max(F.when(here, place(q) - F.floor(place(q)))).alias(f"frac{i}"))
    return found.groupBy(*by).agg(*aggs)


def exact_percentiles(
    df: DataFrame, value: str, quantiles: list[float], names: list[str], by: list[str] | None = None
) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` as doubles, in one row or one per group of ``by``.

    With n values sorted ascending and h = (n - 1) q, the result is
    x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]); null when n = 0.
    """
    bounds = percentile_bounds(df, value, quantiles, by)
    cols = []
    for i, name in enumerate(names):
        lo = F.col(f"lo{i}").cast("double")
        hi = F.col(f"hi{i}").cast("double")
        cols.append((lo + F.col(f"frac{i}") * (hi - lo)).alias(name))
    return bounds.select(*(by or []), *cols)
