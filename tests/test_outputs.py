"""Jobs that write: missing columns, publishing again, and reports read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs
from tillroll.sources import catalog
from tillroll.sources.tables import read_table


def test_missing_columns_stop_every_job(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "invoice_sheet").drop("Country", "Quantity").write.parquet(f"{tmp_path}/invoice_sheet.parquet")
    for job in (jobs.source_conform, jobs.clean_lines, jobs.retail_batch_run, jobs.quality_gated_publish):
        with pytest.raises(ValueError, match="Country, Quantity"):
            job(spark, str(tmp_path))


def test_extra_columns_pass_through(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "invoice_sheet").withColumn("Till", F.lit(4)).write.parquet(f"{tmp_path}/invoice_sheet.parquet")
    assert jobs.source_conform(spark, str(tmp_path)).columns[-1] == "Till"
    assert jobs.audit_raw(spark, str(tmp_path)).first().raw_columns == 9


def test_publishing_replaces_all_tables_or_none(spark):
    first = {name: spark.range(n) for n, name in enumerate(("left", "right"), 1)}
    catalog.publish_tables(spark, first, "publish_test")
    broken = {"left": spark.range(5), "right": spark.range(5).select(F.raise_error(F.lit("made-up fault")).alias("id"))}
    with pytest.raises(Exception, match="made-up fault"):
        catalog.publish_tables(spark, broken, "publish_test")
    assert [spark.table(f"publish_test.{name}").count() for name in first] == [1, 2]
    again = catalog.publish_tables(spark, {name: spark.range(7) for name in first}, "publish_test")
    assert {r.table_name: r.row_count for r in again.collect()} == {"left": 7, "right": 7}


def test_publishing_works_in_a_folder_used_before(spark, small_dir):
    jobs.star_publish(spark, small_dir)
    spark.sql("DROP TABLE retail_analytics.dim_date")
    assert jobs.quality_gated_publish(spark, small_dir).where("violation_count > 0").count() == 0


def test_reports_keep_their_fields(spark, small_dir):
    rows = jobs.json_report_export(spark, small_dir).collect()
    counts = {name: sum(r.report == name for r in rows) for name in ("analysis_summary", "data_quality")}
    assert counts == {"analysis_summary": 22, "data_quality": 46}
    values = {r.field: r.value for r in rows if r.report == "data_quality"}
    assert len(values["summary_metrics.revenue_gbp"].split(".")[1]) == 2
    assert len(values["summary_metrics.repeat_customer_share"].split(".")[1]) == 4
