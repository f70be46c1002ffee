"""What keeps cleaning within bounds on large sheets: where lines are shuffled, and what is held in memory."""

from __future__ import annotations
from tillroll.operators import cleaning
from tillroll.plans import batch
from tillroll.schemas import RAW_SHEET

# Made-up lines: the second repeats the first, the third lacks its description.
LINES = [
    ("1", "10001", "MUG", "2", "2021-05-03 10:00:00", "1.50", "7", "France"),
    ("1 ", "10001", " MUG", "2.0", "2021-05-03 10:00", "1.5", "7", "FRANCE"),
    ("2", "10001", None, "1", "2021-06-01 09:00:00", "4.00", None, "Eire"),
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_not_looked_for_before_the_shuffle(spark):
    raw = spark.createDataFrame(LINES, RAW_SHEET)
    for lines in (cleaning.priced_lines(raw), cleaning.dedup_lines(cleaning.drop_incomplete(cleaning.typed_lines(raw)))):
        after, before = plan(lines).split("Exchange")
        assert "Aggregate" in after and "Aggregate" not in before
        assert lines.count() == 2


def test_lines_are_sorted_to_find_repeats_not_hashed(spark):
    raw = spark.createDataFrame(LINES, RAW_SHEET)
    valid = cleaning.drop_incomplete(cleaning.typed_lines(raw))
    for lines in (cleaning.priced_lines(raw), cleaning.dedup_lines(valid)):
        for read in (lines, lines.select("quantity")):
            assert "SortAggregate" in plan(read) and "HashAggregate" not in plan(read)


def test_large_sheets_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_LINES", 1)
    lines = cleaning.priced_lines(spark.createDataFrame(LINES * 100, RAW_SHEET))
    assert ", 301), REPARTITION_BY_NUM" in plan(lines)
    assert lines.count() == 2


def test_text_rules_run_once_for_complete_lines(spark):
    lines = cleaning.drop_incomplete(cleaning.typed_lines(spark.createDataFrame(LINES, RAW_SHEET)))
    filters = [line for line in plan(lines).splitlines() if "Filter" in line]
    assert filters and not any("trim" in line for line in filters)


def test_filling_descriptions_does_not_shuffle_the_lines(spark):
    lines = cleaning.clean_lines(spark.createDataFrame(LINES, RAW_SHEET))
    assert "Exchange hashpartitioning" not in plan(lines)
    assert sorted(r.description for r in lines.collect()) == ["MUG", "MUG"]
