"""Tests for the data sorted and shuffled when deduplicating record versions."""

from rationcast.operators.panel import clean_panel
from tests.builders import make_input_df, collect_sorted, record
from tests.test_query_plans import capture_query_plan


def test_measures_are_parsed_before_shuffle(spark, capsys):
    versions = [
        record(1, "a", "2024_06", people=5),
        record(2, "a", "2024_06", people=" 1e2 "),
    ]
    panel_df = clean_panel(
        make_input_df(spark, "flood_records", versions).localCheckpoint()
    )
    plan = capture_query_plan(panel_df, capsys)
    assert plan.rindex("regexp_extract(population_affected_total") < plan.index(
        "hashpartitioning"
    )
    assert collect_sorted(panel_df, "record_id", "kits_required") == [(2, 20)]
