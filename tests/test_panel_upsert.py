"""Tests for the behavior and cost of upserting a batch of records into the panel table."""

from rationcast.plans.ingest import to_stored_panel
from rationcast.streaming.records import build_panel_upsert_job
from tests.builders import make_input_df, collect_sorted, record
from tests.test_query_plans import count_operators, capture_query_plan


def test_upsert_replaces_rows_only_with_newer_versions(spark, tmp_path):
    initial = [record(5, "a", "2024_06"), record(6, "a", "2024_07")]
    updates = [
        record(4, "a", "2024_06"),
        record(7, "a", "2024_07"),
        record(8, "b", "2024_08"),
    ]
    deliveries = initial, [], [record(9, None, "2024_06")], updates
    batches = [
        make_input_df(spark, "flood_records", rows).localCheckpoint()
        for rows in deliveries
    ]
    job = build_panel_upsert_job(batches[0], str(tmp_path))
    for batch_df in batches:
        job.apply(batch_df)
    assert collect_sorted(job.result.read(), "record_id") == [(5,), (7,), (8,)]
    assert collect_sorted(job.other_tables[0].read(), "record_id") == [(9,)]


def test_deduplicated_rows_need_no_extra_sort_before_write(spark, capsys):
    records_df = make_input_df(spark, "flood_records", [record(1, "a", "2024_06")] * 2)
    panel_df = to_stored_panel(records_df.localCheckpoint())
    sorted_df = panel_df.sortWithinPartitions("date", "object_id")
    assert count_operators(
        capture_query_plan(sorted_df, capsys), "Sort"
    ) == count_operators(capture_query_plan(panel_df, capsys), "Sort")
