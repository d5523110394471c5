"""Check that training and rescoring avoid unnecessary data movement."""

import numpy as np

from rationcast.model import node_statistics
from rationcast.operators.features import build_feature_table
from rationcast.sources.inputs import table_path
from rationcast.sources.workspace import stage
from tests.builders import month


def test_extracts_all_routing_columns_as_contiguous_arrays():
    bins = np.random.default_rng(0).integers(0, [3, 900, 40, 70_000], (2001, 4))
    grid = node_statistics.BinGrid([1] * 4, bins.max(axis=0), 2)
    columns = grid.columns(grid.rows(bins, np.zeros(len(bins))))
    assert all(column.flags.c_contiguous for column in columns)
    np.testing.assert_array_equal(columns, bins.T)
