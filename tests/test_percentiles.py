"""Tests for exact percentiles against NumPy, covering the direct and search-based code paths."""

from datetime import date

import numpy as np
import pytest

from rationcast.operators import percentiles
from rationcast.operators.percentiles import exact_percentiles, percentiles_before
from tests.builders import make_df, collect_sorted

QUANTILES = [0.0, 0.25, 0.5, 0.9, 1.0]


def _make_sample_groups() -> dict[str, list[float | None]]:
    rng = np.random.default_rng(3)
    return {
        "single": [4.0],
        "even": [1.0, 2.0, 3.0, 10.0, None],
        "mostly zero": [0.0] * 500 + [-0.0] * 100 + rng.exponential(size=60).tolist(),
        "both signs": rng.normal(size=900).tolist(),
        "extremes": [-1e300, -5e-324, 5e-324, 1e-300, 1.0, 1e300] * 3,
        "neighbouring doubles": (1 + np.arange(300) * np.finfo(float).eps).tolist(),
        "only nulls": [None] * 20,
    }


@pytest.fixture
def rows(spark):
    values = [
        (name, value)
        for name, group in _make_sample_groups().items()
        for value in group
    ]
    return make_df(spark, "name string, x double", values).repartition(5)


def test_direct_and_search_paths_match_numpy_and_each_other(rows, many_partitions):
    direct = collect_sorted(exact_percentiles(rows, ["name"], ["x"], QUANTILES))
    assert (
        collect_sorted(
            exact_percentiles(rows, ["name"], ["x"], QUANTILES, group_row_limit=3)
        )
        == direct
    )
    for name, row_count, result in direct:
        group = _make_sample_groups()[name]
        non_null_values = [value for value in group if value is not None]
        assert row_count == len(group)
        if non_null_values:
            np.testing.assert_allclose(
                result, np.quantile(non_null_values, QUANTILES), rtol=1e-14
            )
        else:
            assert result is None


def test_search_terminates_when_every_grid_level_is_needed(rows, monkeypatch):
    monkeypatch.setattr(percentiles, "_MOST_CELLS", 1)
    result_df = exact_percentiles(rows, ["name"], ["x"], 0.5, group_row_limit=0)
    assert collect_sorted(result_df) == collect_sorted(
        exact_percentiles(rows, ["name"], ["x"], 0.5)
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_global_median_of_integers_interpolates(spark, limit):
    df = make_df(
        spark, "x long, y double", [(1, None), (2, None), (3, None), (10, 7.0)]
    )
    medians_df = exact_percentiles(df, [], ["x", "y"], 0.5, group_row_limit=limit)
    assert collect_sorted(medians_df) == [(4, 2.5, 7)]


def test_empty_table_has_null_percentiles(spark):
    assert collect_sorted(
        exact_percentiles(make_df(spark, "x double", []), [], ["x"], 0.9)
    ) == [(0, None)]


@pytest.mark.parametrize("limit", [0, 10_000])
def test_monthly_percentiles_use_only_prior_rows(spark, limit):
    rng = np.random.default_rng(5)
    values = [(date(2025, n % 6 + 1, 1), float(rng.normal(n % 6))) for n in range(600)]
    months = [date(2025, month, 1) for month in (1, 2, 5, 9)]
    df = make_df(spark, "date date, x double", values)
    result_df = percentiles_before(df, months, ["x"], 0.9, group_row_limit=limit)
    prior_values = {
        month: [x for day, x in values if day < month] for month in months[1:]
    }
    assert collect_sorted(result_df) == [
        (month, len(xs), pytest.approx(np.quantile(xs, 0.9)))
        for month, xs in prior_values.items()
    ]
