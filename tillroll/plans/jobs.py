"""One function per query: ``(spark, tables_dir) -> DataFrame``.

Each reads the dataset's own tables (``invoice_sheet`` for the clean-line
metrics, the ``wh_*`` tables for the warehouse checks and reports) and composes
the operators. Nothing is computed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import normalize_country, normalize_description, normalize_invoice_no, normalize_stock_code
from tillroll.operators import baskets, cleaning, cohorts, credits, customers, dashboard, profiling
from tillroll.operators import quality, recommendations, revenue_changes, sales, star, summary, warehouse
from tillroll.plans.batch import (
    csv_export,
    csv_scan,
    quality_gated_publish,
    json_report_export,
    quality_report,
    retail_batch_run,
    star_publish,
    warehouse_merge,
    warehouse_repair,
    warehouse_sql_report,
)
from tillroll.runtime import materialize
from tillroll.sources.tables import read_raw_sheet, read_warehouse


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_sheet(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines, stored once, so that results may read them more than once."""
    return cleaning.clean_lines(_raw(spark, tables_dir))


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines for results that don't read descriptions: missing ones are not filled."""
    return cleaning.priced_lines(_raw(spark, tables_dir))


def _stored_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same, stored once for results that read them more than once."""
    return materialize(_priced(spark, tables_dir))


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible lines without filled descriptions."""
    return sales.eligible_sales(_priced(spark, tables_dir))


def _described_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible lines with filled descriptions."""
    return sales.eligible_sales(_lines(spark, tables_dir))


# Cleaning stages ---------------------------------------------------------------------------


def source_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.source_conform(_raw(spark, tables_dir))


def _distinct_rule(spark, tables_dir, column, rule, raw_name, out_name):
    raw = _raw(spark, tables_dir)
    return (
        raw.where(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .select(F.col(column).alias(raw_name), rule(column).alias(out_name))
    )


def normalize_invoice_no_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_rule(spark, tables_dir, "InvoiceNo", normalize_invoice_no, "raw_invoice_no", "invoice_no")


def normalize_stock_code_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_rule(spark, tables_dir, "StockCode", normalize_stock_code, "raw_stock_code", "stock_code")


def normalize_description_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_rule(spark, tables_dir, "Description", normalize_description, "raw_description", "description")


def normalize_country_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _distinct_rule(spark, tables_dir, "Country", normalize_country, "raw_country", "country")


def coerce_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.coerced_values(_raw(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(cleaning.typed_lines(_raw(spark, tables_dir)))


def dropped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dropped_rows(_raw(spark, tables_dir))


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return cleaning.dedup_lines(cleaning.drop_incomplete(cleaning.typed_lines(raw)), raw.count())


def flag_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.flag_lines(dedup_lines(spark, tables_dir))


def line_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.priced_lines(_raw(spark, tables_dir))


def impute_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.impute_description(cleaning.priced_lines(_raw(spark, tables_dir)))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir)


# Audits ----------------------------------------------------------------------------------------


def audit_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_raw(_raw(spark, tables_dir))


def audit_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_validity(_raw(spark, tables_dir))


def audit_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_clean(_raw(spark, tables_dir))


def audit_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.audit_flags(_priced(spark, tables_dir))


def integrity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = read_warehouse(spark, tables_dir)
    return quality.integrity_checks(wh["fact_line"], wh["dim_product"], wh["dim_date"])


def constraint_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = read_warehouse(spark, tables_dir)
    return quality.constraint_checks(wh["dim_date"], wh["dim_product"], wh["dim_customer"], wh["fact_line"])


# Star schema -----------------------------------------------------------------------------------


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_date(_priced(spark, tables_dir))


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_product(_lines(spark, tables_dir))


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customer(_priced(spark, tables_dir))


def fact_sales_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_sales_line(_lines(spark, tables_dir))


# Sales metrics ---------------------------------------------------------------------------------


def eligible_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.eligible_sales(_lines(spark, tables_dir))


def invoice_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.invoice_rollup(_sales(spark, tables_dir))


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.monthly_kpis(_sales(spark, tables_dir)).orderBy("month")


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_performance(_described_sales(spark, tables_dir))


def country_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.country_performance(_sales(spark, tables_dir))


def repeat_customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.repeat_customer_stats(_sales(spark, tables_dir))


def order_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.order_value_stats(sales.eligible_sales(_stored_priced(spark, tables_dir))).drop("_median_exact")


def revenue_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _described_sales(spark, tables_dir)
    return sales.revenue_leaders(sales.country_performance(s), sales.product_performance(s), sales.monthly_kpis(s))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_products(sales.product_performance(_described_sales(spark, tables_dir)))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.top_countries(sales.country_performance(_sales(spark, tables_dir)))


def latest_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.latest_months(sales.monthly_kpis(_sales(spark, tables_dir)))


def analysis_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.analysis_summary(_lines(spark, tables_dir))


# Customers -------------------------------------------------------------------------------------


def rfm_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.rfm_base(_stored_priced(spark, tables_dir)).drop("snapshot")


def quartile_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = materialize(customers.rfm_base(_stored_priced(spark, tables_dir)))
    return customers.quartile_scores(base).select("customer_id", *customers.SCORES.values())


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_rfm(_stored_priced(spark, tables_dir))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_segments(customers.customer_rfm(_stored_priced(spark, tables_dir)))


def customer_revenue_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_revenue_distribution(customers.rfm_base(_stored_priced(spark, tables_dir)))


def segment_country_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _stored_priced(spark, tables_dir)
    return customers.segment_country_kpis(lines, customers.customer_rfm(lines))


def rfm_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer scores and segments as of every month end."""
    return cohorts.rfm_snapshot_history(_priced(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers buy again in each month after their first, and for how much."""
    return cohorts.cohort_retention(_priced(spark, tables_dir))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in net revenue by new and dropped products, units, prices and returns."""
    return revenue_changes.revenue_change_drivers(_priced(spark, tables_dir))


def credit_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each cancellation or return undoes a purchase on record."""
    return credits.match_credits(_priced(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that customers often buy in one order."""
    return baskets.products_bought_together(_priced(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought yet."""
    return recommendations.product_recommendations(_priced(spark, tables_dir))


# Warehouse -------------------------------------------------------------------------------------


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_warehouse(spark, tables_dir)["fact_line"]


def kpi_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.kpi_overview(_fact(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = read_warehouse(spark, tables_dir)
    return warehouse.monthly_trend(wh["fact_line"], wh["dim_date"])


def product_rank_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = read_warehouse(spark, tables_dir)
    return warehouse.product_rank_share(wh["fact_line"], wh["dim_product"])


def customer_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.customer_type_share(_fact(spark, tables_dir))


def country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.country_sales(_fact(spark, tables_dir))


def top_quartile_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.top_quartile_customers(_fact(spark, tables_dir))


# Profiling and dashboard ----------------------------------------------------------------------


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_profile(_lines(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_profile(_lines(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.numeric_profile(_stored_priced(spark, tables_dir))


def approx_numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_numeric_profile(_priced(spark, tables_dir))


def flag_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.flag_breakdown(_priced(spark, tables_dir))


def country_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.country_line_counts(_priced(spark, tables_dir))


def sliced_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.sliced_kpis(_stored_priced(spark, tables_dir))


def approx_sliced_purchasers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.approx_sliced_purchasers(_priced(spark, tables_dir))


def product_country_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.product_country_sales(_priced(spark, tables_dir))


def monthly_country_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.monthly_country_kpis(_priced(spark, tables_dir))


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the dataset's spreadsheet exports into raw invoice-line rows."""
    from tillroll.sources.tables import read_table
    from tillroll.sources.workbook import workbook_rows

    return workbook_rows(read_table(spark, tables_dir, "workbook_files"))
