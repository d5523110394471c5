"""Tests for building and reading tables as wide as the training table."""

import re

import pytest
from pyspark.errors import NumberFormatException

from rationcast.operators.features import build_feature_table
from rationcast.sources.inputs import read_stage_table
from rationcast.sources.schemas import DOUBLE, build_schema
from tests.builders import make_input_df, collect_sorted, record
from tests.test_query_plans import capture_query_plan

MEASURE_COLUMNS = [f"measure_{index}" for index in range(72)]


def read_line(spark, path, fields):
    path.write_text(f"{','.join(MEASURE_COLUMNS)}\n{','.join(fields)}\n")
    return read_stage_table(spark, str(path), build_schema((DOUBLE, MEASURE_COLUMNS)))


def test_wide_csv_casts_avoid_whole_stage_codegen(spark, tmp_path, capsys):
    df = read_line(spark, tmp_path / "wide.csv", ["", " 1.5", "inf"] * 24)
    assert not re.search(r"\* Project", capture_query_plan(df, capsys))
    assert collect_sorted(df) == [(None, 1.5, float("inf")) * 24]


def test_wide_csv_rejects_malformed_number(spark, tmp_path):
    with pytest.raises(NumberFormatException):
        read_line(spark, tmp_path / "wide.csv", ["1"] * 71 + ["many"]).collect()


def test_feature_table_parses_numbers_before_shuffle(spark, capsys):
    records_df = make_input_df(
        spark, "flood_records", [record(1, "a", "2024_06")]
    ).localCheckpoint()
    plan = capture_query_plan(build_feature_table(records_df), capsys)
    assert plan.rindex("regexp_extract(population_affected_total") < plan.index(
        "hashpartitioning"
    )
