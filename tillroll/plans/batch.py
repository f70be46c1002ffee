"""End-to-end batch jobs: the retail pipeline, exports, publishing and the warehouse report.

Clean lines are written once as Parquet into the run folder and every output
derives from that materialised copy, so all outputs see the same lines and
the expensive cleaning runs once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, customers, merge, quality, repair, sales, star, summary, warehouse
from tillroll.runtime import materialize, new_run_id, output_root
from tillroll.schemas import CLEAN_LINE
from tillroll.sources import catalog, files
from tillroll.sources.tables import read_raw_sheet, read_warehouse, table_path

CSV_TABLES = [
    "clean_transactions",
    "dim_date",
    "dim_product",
    "dim_customer",
    "fact_sales_line",
    "monthly_kpis",
    "product_performance",
    "country_performance",
    "customer_rfm",
    "customer_segments",
]
REPORTS = ["analysis_summary", "data_quality"]


def _require_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sheet; a missing or unreadable source is an error, never a fallback."""
    path = table_path(tables_dir, "invoice_sheet")
    try:
        raw = read_raw_sheet(spark, tables_dir)
    except ValueError:
        raise
    except Exception as exc:
        raise FileNotFoundError(f"raw invoice sheet not readable at {path}") from exc
    return raw


def result_tables(spark: SparkSession, lines: DataFrame, work: str) -> dict[str, DataFrame]:
    """The ten CSV tables from one set of clean lines; the fact is materialised once."""
    tables = star.star_tables(lines)
    fact_path = f"{work}/_fact_sales_line"
    tables["fact_sales_line"].write.mode("errorifexists").parquet(fact_path)
    tables["fact_sales_line"] = spark.read.parquet(fact_path)
    eligible = sales.eligible_sales(lines)
    rfm = customers.customer_rfm(lines)
    return {
        "clean_transactions": lines,
        "dim_date": tables["dim_date"],
        "dim_product": tables["dim_product"],
        "dim_customer": tables["dim_customer"],
        "fact_sales_line": tables["fact_sales_line"],
        "monthly_kpis": sales.monthly_kpis(eligible).orderBy("month"),
        "product_performance": sales.product_performance(eligible),
        "country_performance": sales.country_performance(eligible),
        "customer_rfm": rfm,
        "customer_segments": customers.customer_segments(rfm),
    }


def _counts(spark: SparkSession, run: str, names: list[str], kind: str, name_col: str) -> DataFrame:
    parts = []
    for name in names:
        path = f"{run}/{name}"
        if kind == "csv":
            counted = files.csv_row_count(spark, path)
        else:
            counted = spark.read.json(path).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counted.select(F.lit(name).alias(name_col), F.col("row_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retail_batch_run(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Raw sheet to ten CSV tables and two JSON reports; returns rows written per output."""
    raw = _require_source(spark, tables_dir)
    root = out_root or f"{output_root(spark)}/retail_batch"
    run_id = new_run_id()
    run = files.run_path(root, run_id)
    lines = cleaning.clean_lines(raw, f"{run}/_clean_lines")
    tables = result_tables(spark, lines, run)
    for name in CSV_TABLES:
        files.write_csv(tables[name], f"{run}/{name}")
    summary_row = summary.analysis_summary(lines, spark.read.options(**files.CSV_OPTIONS).schema(tables["customer_rfm"].schema).csv(f"{run}/customer_rfm"))
    files.write_json_report(summary_row, f"{run}/analysis_summary")
    stored_summary = files.read_json_report(spark, f"{run}/analysis_summary", summary_row.schema)
    report = quality.quality_report(raw, lines, stored_summary)
    cleaning.dropped_rows(raw).write.parquet(f"{run}/_dropped_rows")
    files.write_json_report(report, f"{run}/data_quality")
    files.record_run(spark, root, run_id, CSV_TABLES + REPORTS)
    return _counts(spark, run, CSV_TABLES, "csv", "output_name").unionByName(
        _counts(spark, run, REPORTS, "json", "output_name")
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All audits of the raw sheet and its clean lines in one row, the summary nested."""
    raw = _require_source(spark, tables_dir)
    lines = cleaning.clean_lines(raw)
    return quality.quality_report(raw, lines, summary.analysis_summary(lines))


DEFINITIONS = ("revenue_definition", "customer_metric_definition")


def _report_fields(report: DataFrame, name: str) -> DataFrame:
    """One row per field of a one-row report, nested fields by their path, definitions left out."""
    paths = []
    for field in report.schema:
        nested = getattr(field.dataType, "fields", None)
        paths += [f"{field.name}.{inner.name}" for inner in nested] if nested else [field.name]
    paths = [path for path in paths if path.split(".")[-1] not in DEFINITIONS]
    pairs = F.array(*(F.struct(F.lit(p).alias("field"), F.col(p).cast("string").alias("value")) for p in paths))
    return report.select(F.lit(name).alias("report"), F.inline(pairs))


def json_report_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the analysis summary and the quality report as JSON; returns their fields as read back."""
    report = materialize(quality_report(spark, tables_dir))
    root = out_root or f"{output_root(spark)}/json_reports"
    run_id = new_run_id()
    reports = {"analysis_summary": report.select("summary_metrics.*"), "data_quality": report}
    for name, frame in reports.items():
        files.write_json_report(frame, f"{files.run_path(root, run_id)}/{name}")
    files.record_run(spark, root, run_id, list(reports))
    latest = files.latest_run(spark, root)
    found = [
        _report_fields(files.read_json_report(spark, f"{latest}/{name}", frame.schema), name)
        for name, frame in reports.items()
    ]
    return found[0].unionByName(found[1])


def csv_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the ten result tables as headed CSV folders; returns dataset, rows and header."""
    raw = _require_source(spark, tables_dir)
    root = out_root or f"{output_root(spark)}/csv_export"
    run_id = new_run_id()
    run = files.run_path(root, run_id)
    lines = cleaning.clean_lines(raw, f"{run}/_clean_lines")
    tables = result_tables(spark, lines, run)
    for name in CSV_TABLES:
        files.write_csv(tables[name], f"{run}/{name}")
    files.record_run(spark, root, run_id, CSV_TABLES)
    counts = _counts(spark, run, CSV_TABLES, "csv", "dataset")
    headers = spark.createDataFrame(
        [(name, files.csv_header(spark, f"{run}/{name}")) for name in CSV_TABLES], "dataset string, header string"
    )
    return counts.join(F.broadcast(headers), "dataset").select("dataset", "row_count", "header")


def csv_scan(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Export the clean lines as CSV and read them back with the clean-line schema."""
    raw = _require_source(spark, tables_dir)
    root = out_root or f"{output_root(spark)}/csv_scan"
    run_id = new_run_id()
    run = files.run_path(root, run_id)
    files.write_csv(cleaning.clean_lines(raw), f"{run}/clean_transactions")
    files.record_run(spark, root, run_id, ["clean_transactions"])
    return files.read_csv(spark, f"{files.latest_run(spark, root)}/clean_transactions", CLEAN_LINE)


def _materialized_star(spark: SparkSession, tables_dir: str, work: str) -> dict[str, DataFrame]:
    raw = _require_source(spark, tables_dir)
    lines = cleaning.clean_lines(raw, f"{work}/_clean_lines")
    out = {}
    for name, df in star.star_tables(lines).items():
        df.write.mode("errorifexists").parquet(f"{work}/{name}")
        out[name] = spark.read.parquet(f"{work}/{name}")
    return out


def star_publish(spark: SparkSession, tables_dir: str, namespace: str = catalog.STAR_NAMESPACE) -> DataFrame:
    """Build the star from the raw sheet and publish it as catalog tables."""
    work = files.run_path(f"{output_root(spark)}/star_publish", new_run_id())
    return catalog.publish_star(spark, _materialized_star(spark, tables_dir, work), namespace)


def quality_gated_publish(spark: SparkSession, tables_dir: str, namespace: str = catalog.STAR_NAMESPACE) -> DataFrame:
    """Build the star, check every constraint, and publish all four tables or none."""
    work = files.run_path(f"{output_root(spark)}/gated_publish", new_run_id())
    return catalog.gated_publish(spark, _materialized_star(spark, tables_dir, work), namespace)


def warehouse_repair(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Repair the loaded star; returns the repaired fact.

    Writes the fact, its three dimensions and the lines that can't be repaired to a new run folder; the loaded
    tables stay as they are. Raises an error if the written tables still break a rule.
    """
    wh = read_warehouse(spark, tables_dir)
    run = files.run_path(out_root or f"{output_root(spark)}/warehouse_repair", new_run_id())

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    lines, lost = repair.split_fact(wh["fact_line"])
    written("quarantined_lines", lost)
    fact = written("fact_sales_line", repair.repair_fact(lines))
    parts = repair.repair_dimensions(fact, wh["dim_product"], wh["dim_customer"])
    dims = {name: written(name, df) for name, df in parts.items()}
    rules = quality.constraint_checks(dims["dim_date"], dims["dim_product"], dims["dim_customer"], fact)
    facts = quality.integrity_checks(fact, dims["dim_product"], dims["dim_date"]).where("check_name != 'fact_rows'")
    broken = rules.where("violation_count > 0").select("rule").union(facts.where("issue_count > 0").select("check_name"))
    if names := [row[0] for row in broken.collect()]:
        raise RuntimeError(f"the repaired warehouse in {run} still breaks: {', '.join(names)}")
    return fact


def warehouse_merge(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the raw sheet into the existing star without a rebuild; returns the merged fact.

    Writes the merged fact and dimensions to a new run folder. Loaded rows are copied as they are, and merging
    the same sheet again adds nothing.
    """
    wh = read_warehouse(spark, tables_dir)
    run = files.run_path(out_root or f"{output_root(spark)}/warehouse_merge", new_run_id())
    lines = cleaning.clean_lines(_require_source(spark, tables_dir), f"{run}/_clean_lines")
    fact, tables = merge_into(wh, lines)
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{run}/{name}")
    fact.write.mode("errorifexists").parquet(f"{run}/fact_sales_line")
    return spark.read.parquet(f"{run}/fact_sales_line")


def merge_into(wh: dict[str, DataFrame], lines: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fact and the dimensions of a star after clean lines are merged into it."""
    loaded = wh["fact_line"].select(*star.FACT_COLUMNS)
    added = materialize(merge.added_lines(loaded, lines))
    export = {"dim_date": star.dim_date, "dim_product": star.dim_product, "dim_customer": star.dim_customer}
    keys = {"dim_date": "date_key", "dim_product": "product_code", "dim_customer": "customer_id"}
    dims = {name: merge.merged_dimension(wh[name], keys[name], added, table(lines)) for name, table in export.items()}
    return loaded.unionByName(added), dims


WAREHOUSE_RESULTS = [
    "kpi_overview",
    "monthly_trend",
    "product_rank_share",
    "customer_type_share",
    "country_sales",
    "top_quartile_customers",
    "integrity_checks",
]


def warehouse_sql_report(spark: SparkSession, tables_dir: str, namespace: str = "retail_analytics_reports") -> DataFrame:
    """Run the warehouse analyses and checks over the loaded star; store each as a table."""
    wh = read_warehouse(spark, tables_dir)
    fact = wh["fact_line"]
    results = {
        "kpi_overview": warehouse.kpi_overview(fact),
        "monthly_trend": warehouse.monthly_trend(fact, wh["dim_date"]),
        "product_rank_share": warehouse.product_rank_share(fact, wh["dim_product"]),
        "customer_type_share": warehouse.customer_type_share(fact),
        "country_sales": warehouse.country_sales(fact),
        "top_quartile_customers": warehouse.top_quartile_customers(fact),
        "integrity_checks": quality.integrity_checks(fact, wh["dim_product"], wh["dim_date"]),
    }
    counts = catalog.publish_tables(spark, results, namespace)
    return counts.select(F.col("table_name").alias("result_name"), "row_count")
