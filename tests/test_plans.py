"""Plan checks: jobs stay in the JVM (no Python evaluation outside the file decoders),
no window orders a whole table, filters and column pruning reach the scans, and
results do not depend on the number of shuffle partitions."""

import pytest

from starforge.plans import jobs
from tests.helpers import data_dir, rows_of

PYTHON_NODES = {"ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow",
                "FlatMapGroupsInPandas"}
SMALL_INPUTS = {"HashAggregate", "ObjectHashAggregate", "SortAggregate",
                "TakeOrderedAndProject", "GlobalLimit", "LocalLimit"}
PASS_THROUGH = {"Sort", "Project", "Exchange", "ShuffleExchange", "Filter",
                "WholeStageCodegen", "InputAdapter", "AQEShuffleRead", "ShuffleQueryStage"}

JOBS = ["campaign_dimension", "product_dimension", "staff_dimension", "merchant_dimension",
        "user_profiles_clean", "user_dimension", "order_lines_clean", "order_dimension",
        "transaction_fact", "sales_wide_table", "weekly_product_type_totals",
        "merchant_order_counts", "top_products_by_orders", "fact_orphan_keys",
        "validate_feed_formats", "user_rekey_map", "user_type_product_mix",
        "basket_size_distribution"]


def physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    return plan


def nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from nodes(children.apply(i))


def first_real_input(node):
    child = node.children().apply(0)
    while child.nodeName() in PASS_THROUGH and child.children().size() == 1:
        child = child.children().apply(0)
    return child.nodeName()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan(spark, name):
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.01")))
    names = [n.nodeName() for n in nodes(plan)]
    assert not PYTHON_NODES & set(names), name
    for node in nodes(plan):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            assert first_real_input(node) in SMALL_INPUTS, (name, node.toString()[:300])


@pytest.mark.parametrize("name", ["order_lines_clean", "order_assignments", "transaction_fact",
                                  "order_dimension"])
def test_no_shuffle_on_a_key_adaptive_execution_cannot_split(spark, name):
    # A repartition on a key sends every row of a hot key to one task, and adaptive
    # execution may not split it; deduplication shuffles on the whole row instead.
    plan = physical(getattr(jobs, name)(spark, data_dir("sf0.01")))
    origins = [n.shuffleOrigin().toString() for n in nodes(plan)
               if n.nodeName() == "Exchange" and hasattr(n, "shuffleOrigin")]
    assert origins and "REPARTITION_BY_COL" not in origins, (name, origins)


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = jobs.late_header_rows(spark, data_dir("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,transaction_date:string,loaded_at:timestamp_ntz>" in text
    fact = jobs.transaction_fact(spark, data_dir("sf0.01"))
    text = fact._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id)]" in text


@pytest.mark.parametrize("name", ["transaction_fact", "user_profiles_clean", "order_dimension",
                                  "product_dimension"])
def test_results_do_not_depend_on_partition_count(spark, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of(getattr(jobs, name)(spark, data_dir("odd")).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
