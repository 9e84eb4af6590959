"""Plan shape: no Python UDFs, no cartesian products, pruned scans, map-side first-row limits."""

from __future__ import annotations

import re

from pawlytics import jobs
from pawlytics.operators.numbering import first_row_per_key
from pawlytics.plans.marts import sales_totals
from pawlytics.plans.staging import staged_rows, typed_rows
from pawlytics.plans.star import StarModel
from pawlytics.schema import RAW_SCHEMA


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_plan_has_no_python_or_cartesian(spark, small_dir):
    for name in ["mart_sales_by_product", "mart_customers_by_country", "store_sales_by_location", "fact_sales"]:
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
            assert bad not in text, (name, bad)


def test_first_row_limit_runs_before_the_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 7 AS k", "id AS o")
    text = first_row_per_key(df, ["k"], ["o"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.undated_sales_quarantine(spark, small_dir))
    assert "ReadSchema" in text and "product_description" not in text


def test_time_mart_needs_no_global_numbering(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    df = jobs.mart_sales_by_time(spark, small_dir)
    assert len(tracker.getJobIdsForGroup()) == before, "building the plan ran jobs"
    assert "rangepartitioning" not in plan_text(df).lower()


def test_time_mart_reads_each_source_once(spark, small_dir):
    assert plan_text(jobs.mart_sales_by_time(spark, small_dir)).count("FileScan parquet") == 2


def test_top_lists_order_only_their_rows(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    for name in ["top_products", "top_customers", "top_rated_products", "top_products_by_quantity"]:
        text = plan_text(getattr(jobs, name)(spark, small_dir))
        assert "TakeOrderedAndProject" in text and "rangepartitioning" not in text.lower(), name
    assert len(tracker.getJobIdsForGroup()) == before, "a whole mart was numbered"


def test_sales_are_aggregated_before_the_store_lookup(spark, small_dir):
    model = jobs.model_from_folder(spark, small_dir)
    plan = model.by_store(sales_totals)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join ") < plan.index("Aggregate [store_name"), "the lookup stands above the aggregation"


def test_first_products_are_sorted_without_their_own_columns(spark):
    sales = spark.createDataFrame([], RAW_SCHEMA)
    step = StarModel.from_staged(staged_rows(sales, sales)).product_base._jdf.queryExecution().optimizedPlan()
    while step.nodeName() != "WindowGroupLimit":
        step = step.children().head()
    columns = step.output().mkString(" ")
    assert "_o_texts" in columns and "product_description" not in columns, columns


def test_code_that_types_a_staging_row_is_short_enough_to_be_compiled(spark, capsys):
    packed = spark.range(10).selectExpr("id AS row_id", "string(id) AS _o_texts")
    typed_rows(packed).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000, sizes
