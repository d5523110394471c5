"""Check that approximate queries stay within their error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rationcast.columns import NUMERIC_INPUTS, SCENARIO_MEASURES
from rationcast.operators.profiling import sketch_affected_circles
from rationcast.queries import model_inputs, records, scenarios
from rationcast.queries.starting_points_sql import TRAINING_TABLE
from tests.comparison import run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_sql(TRAINING_TABLE, data_dir).to_pandas()


def assert_within_one_percent_of_rank(estimate, values, quantile):
    values, max_rank = np.sort(values), len(values) - 1
    lower = math.floor((quantile - 0.01) * max_rank)
    upper = math.ceil((quantile + 0.01) * max_rank)
    assert values[lower] - 1e-9 <= estimate <= values[upper] + 1e-9


def test_approx_seasonal_p90_is_within_rank_tolerance(spark, data):
    data_dir, training_pdf = data
    groups = dict(list(training_pdf.groupby(["district", "month"]))) | {
        ("all", 0): training_pdf
    }
    for row in scenarios.approx_seasonal_p90(spark, data_dir).collect():
        group = groups.pop((row.district, row.month))
        assert row.basis_rows == len(group)
        for measure in SCENARIO_MEASURES:
            assert_within_one_percent_of_rank(row[measure], group[measure], 0.9)
    assert not groups


def test_approx_feature_quartiles_are_within_rank_tolerance(spark, data):
    data_dir, training_pdf = data
    rows = model_inputs.approx_feature_quartiles(spark, data_dir).collect()
    assert len(rows) == 2 * len(NUMERIC_INPUTS)
    for row in rows:
        values = training_pdf[row.feature][
            (training_pdf.year < 2025) == (row.side == "train")
        ]
        exact_stats = (len(values), values.min(), values.max())
        assert (row.value_count, row.min_value, row.max_value) == pytest.approx(
            exact_stats
        )
        for estimate, quantile in [(row.p25, 0.25), (row.p50, 0.5), (row.p75, 0.75)]:
            assert_within_one_percent_of_rank(estimate, values, quantile)


def test_approx_affected_circle_counts_are_within_tolerance(spark, data):
    data_dir, training_pdf = data
    affected_pdf = training_pdf[training_pdf.kits_required > 0]
    affected_pdf = pd.concat([affected_pdf, affected_pdf.assign(district="all")])
    groups = dict(
        list(
            pd.concat([affected_pdf, affected_pdf.assign(year=0)]).groupby(
                ["district", "year"]
            )
        )
    )
    for row in records.approx_affected_circles(spark, data_dir).collect():
        group = groups.pop((row.district, row.year))
        assert (row.circle_months, row.kits_required) == (
            len(group),
            group.kits_required.sum(),
        )
        assert row.affected_circles == pytest.approx(
            group.object_id.nunique(), rel=0.05, abs=2
        )
    assert not groups


def test_high_cardinality_sketch_counts_circles_once_across_years(spark):
    panel_df = spark.range(200_000).select(
        (F.col("id") % 100_000).cast("string").alias("object_id"),
        F.lit("HUB").alias("district"),
        F.expr("make_date(2024 + id div 100000, 6, 1)").alias("date"),
        F.lit(1).alias("kits_required"),
    )
    for row in sketch_affected_circles(panel_df).collect():
        assert row.affected_circles == pytest.approx(100_000, rel=0.05)
