"""Tests for row numbering, running totals and FIFO matching against plain Python loops."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from rationcast.operators.matching import match_in_order, allocate_up_to_limit
from rationcast.operators.ordering import with_row_number, with_running_totals
from tests.builders import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("many_partitions")

_RANDOM = Random(11)
ROWS = [(_RANDOM.choice("aaaaabcd"), n, _RANDOM.randint(0, 9)) for n in range(400)]
SORTED_ROWS = sorted(ROWS, key=lambda row: (row[0], -row[2], row[1]))
GROUPS = [list(group) for _, group in groupby(SORTED_ROWS, key=lambda row: row[0])]


@pytest.fixture
def rows(spark):
    return make_df(spark, "team string, id int, kits int", ROWS)


def test_row_numbers_are_global_without_grouping(rows):
    numbered_df = with_row_number(rows, ["team", F.desc("kits"), "id"])
    assert collect_sorted(numbered_df) == sorted(
        (*row, n) for n, row in enumerate(SORTED_ROWS, 1)
    )


def test_row_numbers_restart_per_group_even_if_group_spans_partitions(rows):
    numbered_df = with_row_number(rows, [F.desc("kits"), "id"], within=["team"])
    assert collect_sorted(numbered_df) == sorted(
        (*row, n) for g in GROUPS for n, row in enumerate(g, 1)
    )


def test_null_keys_form_their_own_group(spark):
    df = make_df(spark, "team string, id int", [(None, 5), ("a", 1), (None, 2)])
    numbered_df = with_row_number(df, ["id"], within=["team"])
    assert collect_sorted(numbered_df, "id", "place") == [(1, 1), (2, 1), (5, 2)]


def test_running_totals_include_current_row(rows):
    amounts = {"total": F.col("kits")}
    totals_df = with_running_totals(
        rows, [F.desc("kits"), "id"], amounts, within=["team"]
    )
    expected = [
        (*row, total)
        for group in GROUPS
        for row, total in zip(group, accumulate(row[2] for row in group), strict=True)
    ]
    assert collect_sorted(totals_df) == sorted(expected)


def test_allocation_stops_at_limit(spark):
    supply = [("a", i, 4, 6) for i in range(3)]
    df = make_df(spark, "team string, id int, kits int, wanted int", supply)
    allocated_df = allocate_up_to_limit(
        df, group="team", order=["id"], amount="kits", limit="wanted"
    )
    assert collect_sorted(allocated_df, "id", "taken") == [(0, 4), (1, 2), (2, 0)]


def test_matching_equals_unit_by_unit_fifo_allocation(spark):
    supply = ROWS[:60] + [("only supply", 1, 5)]
    demand = ROWS[60:110] + [("only demand", 1, 5)]
    expected = []
    for team in "abcd":
        supply_ids, demand_ids = (
            [row_id for name, row_id, kits in side if name == team for _ in range(kits)]
            for side in (supply, demand)
        )
        pairs = groupby(zip(supply_ids, demand_ids, strict=False))
        expected += [(team, *pair, len(list(kits))) for pair, kits in pairs]
    matches_df = match_in_order(
        make_df(spark, "team string, giver int, kits int", supply),
        ["giver"],
        make_df(spark, "team string, taker int, kits int", demand),
        ["taker"],
        group="team",
        amount="kits",
    )
    assert collect_sorted(matches_df, "team", "giver", "taker", "kits") == sorted(
        expected
    )
