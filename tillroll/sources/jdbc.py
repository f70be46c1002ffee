"""Rebuilding the star schema in an external relational database over JDBC.

Each executor opens its own connections and writes its partitions in batches.
Tables are emptied by a truncating overwrite (created when absent), dimensions
first and the fact last. Spark commits per partition, so run the constraint
checks first; on a target that enforces foreign keys, empty the fact before
the dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_ORDER = ["dim_date", "dim_product", "dim_customer", "fact_sales_line"]


def load_star(
    spark: SparkSession,
    star: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    schema: str = "retail_analytics",
    batch_size: int = 10_000,
    partitions: int = 8,
) -> DataFrame:
    missing = [name for name in LOAD_ORDER if name not in star]
    if missing:
        raise FileNotFoundError("missing input tables: " + ", ".join(missing))
    for name in LOAD_ORDER:
        (
            star[name]
            .repartition(partitions)
            .write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", str(batch_size))
            .option("numPartitions", str(partitions))
            .jdbc(url, f"{schema}.{name}", properties=properties)
        )
    counts = [
        spark.read.jdbc(url, f"{schema}.{name}", properties=properties)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in LOAD_ORDER
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
