"""Check that training avoids unnecessary scans, shuffles and sorts."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rationcast.model import encoding, growth, node_statistics
from rationcast.model import forest as forests
from rationcast.model.forest import ForestSettings, bootstrap_weight, fit_forest
from rationcast.operators.splits import holdout_split
from tests.builders import make_df, collect_sorted

TINY_FOREST_SETTINGS = ForestSettings(trees=2, max_depth=4)
EXAMPLE_SCHEMA = "example_id long, inputs array<double>, target long"


def test_union_of_persisted_examples_fits_same_forest_as_full_dataset(spark):
    df = make_df(
        spark,
        EXAMPLE_SCHEMA,
        [(n, [n * 1.0, n % 5 + 1.0], n * n % 17) for n in range(200)],
    )
    with (
        forests.persist_examples(df.filter("example_id < 70")) as first_df,
        forests.persist_examples(df.filter("example_id >= 70")) as second_df,
    ):
        union_forest = forests.fit_persisted(
            first_df.union(second_df), 1, TINY_FOREST_SETTINGS
        )
    assert collect_sorted(union_forest.splits) == collect_sorted(
        fit_forest(df, 1, TINY_FOREST_SETTINGS).splits
    )


def test_tree_with_empty_bootstrap_sample_has_no_splits(spark):
    df = make_df(spark, EXAMPLE_SCHEMA, [(n, [n * 1.0, 1.0], n) for n in range(20)])
    out_of_bag_df = df.filter(bootstrap_weight(F.lit(0), 42) == 0)
    assert not out_of_bag_df.isEmpty()
    assert fit_forest(out_of_bag_df, 1, ForestSettings(trees=1)).splits.isEmpty()


@pytest.mark.parametrize("parts", [1, 3])
def test_grid_built_from_batch_bounds_covers_every_bin(spark, parts):
    inputs = [
        [None, None, math.nan, None, -math.inf, 5.0, 0.0, -1.0, -1.0],
        [None, math.nan, 2.0, 3.0, 1.0, 5.0, 1e-9, -1.0, 40.0],
        [None, None, 2.5, 900.0, math.inf, 5.0, 7.0, -1.0, 12.0],
    ]
    origins = [0.0, math.nan, 2.0, 3.0, -math.inf, 5.0, 0.0]
    df = make_df(
        spark, EXAMPLE_SCHEMA, [(index, row, 0) for index, row in enumerate(inputs)]
    )
    with forests.persist_examples(
        df.repartitionByRange(parts, "example_id")
    ) as persisted_df:
        grid = forests._grid(persisted_df.drop("examples"), origins, 9)
    bins = node_statistics.bin_inputs(pa.array(inputs), origins)
    cells = grid.cells(grid.rows(bins, np.zeros(3)))
    assert (cells < grid.bounds[1:]).all()
    np.testing.assert_array_equal(cells > grid.firsts, bins > 0)


@pytest.mark.parametrize(("limit", "is_shuffled"), [(2, False), (1, True)])
def test_category_encoding_shuffles_only_above_broadcast_limit(
    spark, monkeypatch, capsys, limit, is_shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(encoding, "SHARED_CATEGORIES", limit)
    category_rows = [("district", "A", 2), ("district", "B", 3)]
    categories_df = make_df(
        session, "source_column string, category string, slot long", category_rows
    )
    df = make_df(session, "district string", [("B",), ("C",)])
    encoded_df = encoding.with_slots(
        df, encoding.broadcast_if_small(categories_df), ["district"]
    )
    encoded_df.explain()
    assert ("hashpartitioning" in capsys.readouterr().out) == is_shuffled
    assert dict(encoded_df.collect()) == {"B": 3, "C": None}


def test_tree_nodes_are_partitioned_evenly_across_tasks(spark):
    nodes_df = spark.range(80).selectExpr("int(id % 40) AS tree", "id DIV 40 AS parent")
    tasks_df = forests._partition_by_task(nodes_df, 8).select(
        "parent", F.spark_partition_id().alias("task")
    )
    assert (
        collect_sorted(tasks_df.groupBy("parent", "task").count(), "count")
        == [(5,)] * 16
    )


def test_histogram_serialization_is_compact_and_lossless():
    sums = np.random.default_rng(0).poisson([[30], [45], [2]], (3, 5000)).astype(float)
    sums[2, 7] = -(2.0**70)
    histogram = node_statistics.Histogram(3 * np.arange(5000), sums)
    chunks = growth.serialize_histogram(histogram)
    assert sum(map(len, chunks)) < histogram.entries().nbytes / 4
    for original, deserialized in zip(
        histogram, zip(*map(growth.from_part, chunks)), strict=True
    ):
        np.testing.assert_array_equal(np.hstack(deserialized), original)


def test_category_slots_from_other_shards_cause_no_extra_sorts(monkeypatch):
    grid = node_statistics.BinGrid([1, 1], [9, 2_000_000], 1)
    rows = grid.rows(np.random.default_rng(0).integers(0, 9, (50, 2)), np.arange(50))
    sort_spy = Mock(wraps=node_statistics._drawn_by_code)
    monkeypatch.setattr(node_statistics, "_drawn_by_code", sort_spy)
    assert (
        len(
            list(
                node_statistics.build_root_histograms(
                    grid, rows, np.ones((40, 50), np.uint8)
                )
            )
        )
        == 40
    )
    assert sort_spy.call_count == 2
