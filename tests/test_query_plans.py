"""Tests for the physical plan properties that jobs need to scale to large datasets."""

import re

from pyspark.sql import functions as F

from rationcast.operators.joins import skew_join
from rationcast.operators.panel import build_month_filter
from rationcast.operators.scenario import get_same_month_history
from rationcast.operators.splits import holdout_split
from rationcast.plans.ingest import panel_table
from rationcast.queries import planning, records, starting_points
from tests.builders import make_df, month


def capture_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir, capsys):
    plan = capture_query_plan(records.clean_panel(spark, sample_dir), capsys)
    assert count_operators(plan, "Exchange") == 1
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")


def test_features_use_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir, capsys
):
    plan = capture_query_plan(starting_points.load_features(spark, sample_dir), capsys)
    assert (count_operators(plan, "Exchange"), count_operators(plan, "Sort")) == (1, 1)
    assert "Python" not in plan


def test_narrow_report_prunes_unused_columns(spark, sample_dir, capsys):
    plan = capture_query_plan(records.top_historical_demand(spark, sample_dir), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [column.split(":")[0] for column in read_schema.split(",")] == [
        "record_id",
        "received_at",
        "object_id",
        "district",
        "timeperiod",
        "population_affected_total",
    ]
    assert count_operators(plan, "TakeOrderedAndProject") == 1


def test_circle_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    circle_df = starting_points.load_features(spark, sample_dir).filter(
        F.col("object_id") == "x"
    )
    assert "EqualTo(object_id,x)" in capture_query_plan(circle_df, capsys)


def test_rankings_avoid_single_partition_shuffles_and_cross_joins(
    spark, sample_dir, capsys
):
    for query in (
        planning.forecast_table,
        planning.priority_list,
        planning.top_predicted_need,
    ):
        plan = capture_query_plan(query(spark, sample_dir), capsys)
        assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan)


def test_skew_join_splits_hot_key_between_aggregations(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 20 > 0, 0, id) AS key", "id"
    )
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"], "left")
    totals_df = joined_df.groupBy("key").agg(F.max("count"), F.max("id"))
    assert min(totals_df.collect()) == (0, 47_501, 49_999)
    assert "skew=true" in capture_query_plan(totals_df, capsys)


def test_month_filter_prunes_panel_partitions(spark, tmp_path, capsys):
    table = panel_table(spark, str(tmp_path))
    df = make_df(spark, "date date, object_id string", [(month("2026_05"), "a")])
    table.replace(df)
    table.upsert(df)
    plan = capture_query_plan(table.read().filter(build_month_filter(df)), capsys)
    assert re.search(r"PartitionFilters: .*2026-05-01", plan)
    assert "EqualTo(date,2026-05-01)" in plan


def test_scenarios_and_splits_prune_training_table_partitions(
    spark, sample_dir, capsys
):
    def get_partition_filters(df):
        return re.search("PartitionFilters: (.*)", capture_query_plan(df, capsys))[1]

    training_df = records.prepare_training_table(spark, sample_dir)
    split = holdout_split(training_df)
    june_df = get_same_month_history(training_df, [month("2026_06")])
    assert "< 2025-01-01" in get_partition_filters(split.train)
    assert ">= 2025-01-01" in get_partition_filters(split.test)
    assert re.search(r"month\(date#\d+\) = 6", get_partition_filters(june_df))
